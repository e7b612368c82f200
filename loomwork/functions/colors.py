"""Light or dark: how bright a garment is, judged by its colour's name.

Words of the name are looked up among the web's named colours. Their relative
luminance decides which ink, white or black, has the higher contrast on the
cloth, and how clear the choice is gives the confidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named web colours with their published RGB values.
RGB = {
    "aqua": "00ffff", "aquamarine": "7fffd4", "azure": "f0ffff", "beige": "f5f5dc", "black": "000000", "blue": "0000ff",
    "brown": "a52a2a", "chocolate": "d2691e", "coral": "ff7f50", "crimson": "dc143c", "cyan": "00ffff", "fuchsia": "ff00ff",
    "gold": "ffd700", "gray": "808080", "green": "008000", "grey": "808080", "indigo": "4b0082", "ivory": "fffff0",
    "khaki": "f0e68c", "lavender": "e6e6fa", "lime": "00ff00", "linen": "faf0e6", "magenta": "ff00ff", "maroon": "800000",
    "navy": "000080", "olive": "808000", "orange": "ffa500", "orchid": "da70d6", "pink": "ffc0cb", "plum": "dda0dd",
    "purple": "800080", "red": "ff0000", "salmon": "fa8072", "sienna": "a0522d", "silver": "c0c0c0", "snow": "fffafa",
    "tan": "d2b48c", "teal": "008080", "tomato": "ff6347", "turquoise": "40e0d0", "violet": "ee82ee", "wheat": "f5deb3",
    "white": "ffffff", "yellow": "ffff00",
}
# Words that move a colour towards white (1) or black (0), by half.
SHADES = {"light": 1.0, "pale": 1.0, "dark": 0.0, "deep": 0.0}
# Confidence below this marks a class for review.
REVIEW_BELOW = 0.3
# Where white and black ink have equal contrast.
EVEN = math.sqrt(1.05 * 0.05) - 0.05


def luminance(rgb: str) -> float:
    """Relative luminance (0 to 1) of an sRGB colour in hexadecimal."""
    parts = [int(rgb[k:k + 2], 16) / 255 for k in (0, 2, 4)]
    linear = [p / 12.92 if p <= 0.04045 else ((p + 0.055) / 1.055) ** 2.4 for p in parts]
    return 0.2126 * linear[0] + 0.7152 * linear[1] + 0.0722 * linear[2]


def _looked_up(words: Column, table: dict[str, float]) -> Column:
    """The mean value of the words that ``table`` has, or null."""
    known = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    found = F.filter(F.transform(words, lambda w: F.try_element_at(known, w)), lambda x: x.isNotNull())
    return F.try_divide(F.aggregate(found, F.lit(0.0), lambda total, x: total + x), F.size(found))


def classify(name: Column) -> Column:
    """struct(light_dark, confidence) for a colour name.

    A name without a known word counts as light, with confidence 0.
    """
    words = F.split(F.lower(F.coalesce(name, F.lit(""))), "[^a-z]+")
    plain, shade = _looked_up(words, {k: luminance(v) for k, v in RGB.items()}), _looked_up(words, SHADES)
    bright = F.coalesce((plain + shade) / 2, plain, shade)
    clear = F.abs(F.log((bright + 0.05) / (EVEN + 0.05))) / math.log(1.05 / (EVEN + 0.05))
    return F.struct(F.when(bright < EVEN, "dark").otherwise("light").alias("light_dark"),
                    F.coalesce(F.round(clear, 3), F.lit(0.0)).alias("confidence"))
