"""Encode string keys as partition folder names.

Spark escapes special characters in folder names, but it writes empty strings to the default (null) partition, and
reads both them and the literal `__HIVE_DEFAULT_PARTITION__` back as null. These two keys are escaped by appending `~`.
So is any key that consists of one of them followed by tildes, which keeps the encoding reversible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMBIGUOUS_KEYS = ("", "__HIVE_DEFAULT_PARTITION__")
_PAD = "~"

# File systems limit names to 255 bytes; leave room for the column name prefix.
_MAX_VALUE_BYTES = 240
_DIGEST_PREFIX = "sha256-"


def _is_ambiguous(value: Column) -> Column:
    return F.rtrim(value, F.lit(_PAD)).isin(*_AMBIGUOUS_KEYS)


def to_folder_value(key: Column) -> Column:
    """Encode `key` as a partition value."""
    return F.when(_is_ambiguous(key), F.concat(key, F.lit(_PAD))).otherwise(key)


def from_folder_value(value: Column) -> Column:
    """Decode a partition value to its original key."""
    return F.when(
        value.endswith(_PAD) & _is_ambiguous(value), F.left(value, F.length(value) - 1)
    ).otherwise(value)


def decode_folder_value(value: str) -> str:
    """Decode a partition value from a folder listing. The plain Python equivalent of `from_folder_value`."""
    return value.removesuffix(_PAD) if value.rstrip(_PAD) in _AMBIGUOUS_KEYS else value


def is_digest(value: Column) -> Column:
    """Check whether a partition value is a hash digest, from which the key cannot be recovered."""
    return value.startswith(_DIGEST_PREFIX)


def to_short_folder_value(key: Column) -> Column:
    """Encode like `to_folder_value`, but hash keys that are too long for a folder name or have the digest prefix."""
    num_bytes = F.octet_length(key)
    # An escaped character takes three bytes, so short keys always fit and can skip the regex count.
    too_long = (num_bytes > _MAX_VALUE_BYTES // 3) & (
        num_bytes + 2 * F.regexp_count(key, F.lit(r"\W")) > _MAX_VALUE_BYTES
    )
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(key, 256))
    return F.when(too_long | is_digest(key), digest).otherwise(to_folder_value(key))
