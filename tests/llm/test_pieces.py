import os
import random
import tracemalloc

import pytest

from postlens.llm.piece_codec import PieceTrie, decode_documents, decoder, encode_documents, encode_texts
from postlens.llm.piece_counts import count_pieces

TEXTS = [
    None, "", " ", "a", "the cat  sat on\nthe mat.", "Hello, wörld! naïve café 梦 \U0001f600", "abcdefghijklmnop" * 300, "  two  leading",
    "trailing ", "the cat  sat on\nthe mat.", "\t\r\n", "E=mc² — “quoted” 1,234.56", "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")


def test_encoding_equals_the_library_in_unigram_mode(docs, vocabulary):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        if piece.piece in vocabulary.pieces:
            piece.score = vocabulary.pieces[piece.piece][1]
    unigram = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    got = {r.doc_id: r.piece_ids for r in encode_documents(docs, vocabulary).collect()}
    assert got == {i: unigram.encode(t or "") for i, t in enumerate(TEXTS)}


def test_decoding_gives_the_text_back(docs, vocabulary):
    rows = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_memory_grows_with_the_length_of_unspaced_texts(vocabulary):
    pick = random.Random(3)
    texts = ["".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(10_000)) for _ in range(2)]  # made-up characters in a row
    trie, known = PieceTrie(vocabulary), {}
    tracemalloc.start()
    ids = encode_texts(texts, trie, known)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [decoder(vocabulary)(row.values.to_numpy()) for row in ids] == texts
    assert peak < 20_000_000 and not known


def test_counts_equal_greedy_wordpiece(docs, vocabulary):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = ["[UNK]"] + [p[1:] if p[0] == "▁" else f"##{p}" for p in vocabulary.pieces if p.strip("▁")]
    reference = Tokenizer(models.WordPiece({p: i for i, p in enumerate(dict.fromkeys(pieces))}, unk_token="[UNK]",
                                           max_input_chars_per_word=10**6))
    reference.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    got = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(docs, vocabulary).collect()}
    assert got == {i: (len((t or "").split()), len(reference.encode(t or "").ids)) for i, t in enumerate(TEXTS)}


def test_empty_tables(spark, docs, vocabulary):
    none = docs.where("false")
    assert decode_documents(encode_documents(none, vocabulary), vocabulary).count() == 0
    assert count_pieces(none, vocabulary).count() == 0
