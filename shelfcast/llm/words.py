"""Native Spark expressions for word splitting, shingling and document identity keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    struct,
    to_json,
    translate,
    when,
)

from shelfcast.operators.ordering import top_n_per_group

# In Java regexes, whitespace covers only the space character and U+0009 to U+000D.
_NON_WHITESPACE_PATTERN = r"\S+"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def coalesce_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: str | Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: str | Column) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce_empty(text), lit(_NON_WHITESPACE_PATTERN), 0)


def extract_normalised_words(text: str | Column) -> Column:
    """Extract lowercased alphanumeric words in any script. Null yields an empty array."""
    return array_remove(
        split(lower(coalesce_empty(text)), _NON_ALPHANUMERIC_PATTERN), ""
    )


def explode_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Explode the ``words`` array into one ``position, shingle`` row per window of ``shingle_size`` words.

    A shorter array yields one shingle of all its words. An empty array yields one row with null position and shingle.
    """
    if shingle_size < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_size}")
    key_cols = [name for name in df.columns if name != "words"]
    n_shingles = greatest(size("words") - shingle_size + 1, lit(1))
    # Zipped slices use codegen, whereas a higher-order function over positions would be interpreted.
    ngrams = arrays_zip(
        *(
            F.slice("words", i + 1, n_shingles).alias(f"word{i}")
            for i in range(shingle_size)
        )
    )
    shingle = concat_ws(" ", *(col("run")[f"word{i}"] for i in range(shingle_size)))
    return df.select(
        *key_cols, posexplode_outer(ngrams).alias("position", "run")
    ).select(
        *key_cols,
        "position",
        when(col("position").isNotNull(), shingle).alias("shingle"),
    )


def identity(digest: str | Column) -> Column:
    """Build a non-null join key that distinguishes rows with a duplicate or null ``doc_id`` by content ``digest``."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(digest)).alias("identity")


def deduplicate_by_identity(docs: DataFrame, digest: Column) -> DataFrame:
    """Keep one deterministic row per ``identity``, as the struct ``row``. Duplicates are dropped before the shuffle."""
    keyed_docs = docs.select(identity(digest), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"))
    return top_n_per_group(keyed_docs, ["identity"], [tiebreaker], 1).select(
        "identity", "row"
    )
