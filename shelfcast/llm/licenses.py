"""Detect license text in documents with MinHash LSH over sliding windows, using built-in Spark expressions.

Templates are split into pieces no longer than the window overlap, so every occurrence of a piece fits within
some window. A template becomes a candidate when one of its pieces shares an LSH band with a window. Candidates
are verified by exact containment: the fraction of the template's shingles found in the document. Case and
punctuation are ignored.

Shingles that appear in no template cannot contribute to containment, so they are filtered out during the scan.
This can only increase a window's similarity to a piece, and leaves very little data to shuffle.

Edge cases: null and empty texts match nothing. Rows with the same or a null ``doc_id`` are searched separately
and their results are combined. Other columns are ignored, and empty input yields empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.license_templates import LicenseTemplate
from shelfcast.llm.words import explode_shingles, extract_normalised_words
from shelfcast.operators.balance import prepare_skew_lookup
from shelfcast.workspace import stash

_BROADCAST_CHARS = 1 << 18
_DOCUMENT_KEYS = ["doc_id", "digest"]


@dataclass(frozen=True)
class ScanSettings:
    """Containment threshold, recall target and MinHash LSH parameters for a license scan.

    Windows span ``2 * piece_shingles`` shingles and overlap by half. A window containing ``min_containment``
    of a piece collides with it with probability at least ``recall``, regardless of the window's other content.
    """

    shingle_words: int = 3
    piece_shingles: int = 8
    min_containment: float = 0.8
    hashes: int = 160
    recall: float = 0.9999

    def __post_init__(self):
        if (
            not 0 < self.min_containment <= 1
            or self.collision_chance(1, 1) < self.recall
        ):
            raise ValueError(
                f"need a containment up to 1, and enough hashes to reach the recall: {self}"
            )

    def collision_chance(self, piece_size: int, band_rows: int) -> float:
        """Return the worst-case probability that a piece shares a band with a window meeting ``min_containment``."""
        min_overlap = ceil(round(self.min_containment * piece_size, 9))
        jaccard = min_overlap / (2 * self.piece_shingles + piece_size - min_overlap)
        return 1 - (1 - jaccard**band_rows) ** (self.hashes // band_rows)

    def band_rows(self, piece_size: int) -> int:
        """Return the largest (most selective) band size that meets the recall target for ``piece_size`` shingles."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self.collision_chance(piece_size, rows) >= self.recall
        )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one ``doc_id, license, containment`` row for each license detected in a document.

    Within a family, a template is reported only if it matches a shingle not covered by higher-ranked templates.
    """
    spark = docs.sparkSession
    maybe_broadcast = (
        broadcast
        if sum(len(template.text) for template in templates) <= _BROADCAST_CHARS
        else lambda df: df
    )
    template_shingles_df = stash(_template_shingles(spark, templates, settings))
    words_df = docs.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        extract_normalised_words("text").alias("words"),
    )
    doc_shingles_df = _hashed_shingles(words_df, settings).join(
        maybe_broadcast(template_shingles_df.select("shingle")), "shingle", "left_semi"
    )
    doc_shingles_df = stash(doc_shingles_df.distinct())

    piece_idx = floor(col("position") / settings.piece_shingles)
    shingle_set = collect_set("shingle").alias("shingles")
    pieces_df = template_shingles_df.groupBy("template", piece_idx.alias("piece")).agg(
        shingle_set
    )
    windows_df = doc_shingles_df.withColumn(
        "window", explode(array(piece_idx - 1, piece_idx))
    )
    # AQE would coalesce these partitions by size, but MinHash signatures are expensive relative to their input size.
    windows_df = windows_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *_DOCUMENT_KEYS, "window"
    )
    windows_df = windows_df.groupBy(*_DOCUMENT_KEYS, "window").agg(shingle_set)

    band_sizes = [
        settings.band_rows(piece_size)
        for piece_size in range(1, settings.piece_shingles + 1)
    ]
    piece_band_size = lit(band_sizes)[size("shingles") - 1]
    piece_bands_df = _minhash_bands(
        pieces_df, ["template"], array(piece_band_size), settings
    ).distinct()
    window_bands_df = _minhash_bands(
        windows_df, _DOCUMENT_KEYS, lit(sorted(set(band_sizes))), settings
    )
    candidates_df = (
        window_bands_df.join(maybe_broadcast(piece_bands_df), "band")
        .select(*_DOCUMENT_KEYS, "template")
        .distinct()
    )

    template_sets_df = template_shingles_df.groupBy(
        "template", "license", "family"
    ).agg(collect_set("shingle").alias("wanted"))
    verified_df = (
        candidates_df.join(
            doc_shingles_df.groupBy(*_DOCUMENT_KEYS).agg(shingle_set), _DOCUMENT_KEYS
        )
        .join(maybe_broadcast(template_sets_df), "template")
        .withColumn("shared", array_intersect("wanted", "shingles"))
        .withColumn("containment", size("shared") / size("wanted"))
        .filter(col("containment") >= settings.min_containment)
    )
    return (
        _drop_subsumed_matches(verified_df)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and their ``containments`` (empty arrays if none match)."""
    matches_df = find_license_matches(docs, templates, settings)
    sorted_matches = sort_array(collect_list(struct("license", "containment")))
    lookup_df = prepare_skew_lookup(
        matches_df.groupBy(col("doc_id").alias("found_id")).agg(
            sorted_matches.alias("found")
        ),
        ["found_id"],
    )
    joined_df = docs.select("doc_id").join(
        lookup_df, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    return joined_df.select(
        "doc_id",
        coalesce("found.license", array()).alias("licenses"),
        coalesce("found.containment", array()).alias("containments"),
    )


def _hashed_shingles(words_df: DataFrame, settings: ScanSettings) -> DataFrame:
    return explode_shingles(words_df, settings.shingle_words).withColumn(
        "shingle", xxhash64("shingle")
    )


def _template_shingles(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    licenses, texts, families = (
        lit([template[i] for template in templates]).cast("array<string>")
        for i in range(3)
    )
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )
    family = coalesce(families[col("template")], concat(lit("template "), "template"))
    words_df = templates_df.select(
        "template", licenses[col("template")], family, extract_normalised_words("text")
    )
    return _hashed_shingles(
        words_df.toDF("template", "license", "family", "words"), settings
    ).dropna(subset="position")


def _minhash_bands(
    shingle_sets_df: DataFrame,
    keys: Sequence[str],
    band_sizes: Column,
    settings: ScanSettings,
) -> DataFrame:
    """Explode each shingle set's MinHash signature into one row per LSH ``band``, for every size in ``band_sizes``."""
    signature = transform(
        sequence(lit(1), lit(settings.hashes)),
        lambda seed: array_min(
            transform("shingles", lambda shingle: xxhash64(seed, shingle))
        ),
    )
    band_starts = sequence(lit(1), settings.hashes - col("rows") + 1, col("rows"))
    bands = transform(
        band_starts,
        lambda start: xxhash64("rows", start, F.slice("signature", start, "rows")),
    )
    signatures_df = shingle_sets_df.select(
        *keys, signature.alias("signature"), band_sizes.alias("sizes")
    )
    return signatures_df.withColumn("rows", explode("sizes")).select(
        *keys, explode(bands).alias("band")
    )


def _drop_subsumed_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches whose shingles are all covered by higher-ranked matches in the same family."""
    family_window = Window.partitionBy(*_DOCUMENT_KEYS, "family").orderBy(
        desc("containment"), -size("shared"), "template"
    )
    covered_shingles = flatten(
        collect_list("shared").over(
            family_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return matches_df.withColumn(
        "own", array_except("shared", covered_shingles)
    ).filter(size("own") > 0)
