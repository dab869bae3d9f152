"""Display labels: language names with flags, emotion emoji."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language code -> display name with its flag, for the thirteen languages the
# forecast form offers.
LANGUAGE_LABELS = {
    "pt": "Portuguese 🇵🇹",
    "ru": "Russian 🇷🇺",
    "ar": "Arabic 🇸🇦",
    "ja": "Japanese 🇯🇵",
    "fr": "French 🇫🇷",
    "en": "English 🇬🇧",
    "es": "Spanish 🇪🇸",
    "de": "German 🇩🇪",
    "zh": "Chinese 🇨🇳",
    "hi": "Hindi 🇮🇳",
    "ko": "Korean 🇰🇷",
    "id": "Indonesian 🇮🇩",
    "it": "Italian 🇮🇹",
}

# Emotion label -> emoji shown on a forecast card; other labels get UNKNOWN_EMOJI.
EMOTION_EMOJI = {
    "Positive": "😄",
    "Negative": "😠",
    "Neutral": "😐",
    "Happy": "😊",
    "Sad": "😢",
    "Angry": "😠",
    "Excited": "🤩",
    "Confused": "🤔",
    "Surprised": "😲",
    "Fear": "😨",
}
UNKNOWN_EMOJI = "❓"


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _lookup(mapping: dict[str, str], c: Column) -> Column:
    return F.try_element_at(_literal_map(mapping), c)


def language_label(col: Column | str) -> Column:
    """Display name with flag for a known code; other values pass through; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_lookup(LANGUAGE_LABELS, c), c)


def language_code(col: Column | str) -> Column:
    """Inverse of language_label: a display name back to its code, others unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    inverse = {v: k for k, v in LANGUAGE_LABELS.items()}
    return F.coalesce(_lookup(inverse, c), c)


def has_language_label(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(LANGUAGE_LABELS))


def emotion_card(col: Column | str) -> Column:
    """Emoji, one space, the emotion; unknown labels get a question mark."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.coalesce(_lookup(EMOTION_EMOJI, c), F.lit(UNKNOWN_EMOJI)), F.lit(" "), c)
