"""Label lookup maintenance: find defective entries and unmapped values, and suggest mappings."""

from collections.abc import Iterable, Sequence
from hashlib import blake2s

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    levenshtein,
    lit,
    named_struct,
    regexp_replace,
    sha2,
    struct,
    substring,
    udf,
    unhex,
    when,
)

from roadledger.functions.scope import is_final
from roadledger.functions.text import is_informative, normalise_label, strip
from roadledger.operators.components import connected_components
from roadledger.operators.joins import skew_join
from roadledger.operators.lookups import Lookups
from roadledger.operators.projections import union_by_name
from roadledger.operators.sizing import broadcast_if_small
from roadledger.operators.standardise import CODE_LOOKUPS, LOOKUP_COLUMNS

TEXT_LOOKUPS = tuple(name for name in LOOKUP_COLUMNS if name not in CODE_LOOKUPS)


def find_lookup_defects(lookups: Lookups) -> DataFrame:
    """Validate the lookups and return one row per entry and ``defect``.

    * ``unreachable``: inputs are upper-cased and stripped first, so this entry can never match.
    * ``padded``: the label would be published with leading or trailing whitespace.
    * ``chained``: the label is itself a raw value that maps to another label.
    * ``near_twin``: another label differs from this one only in punctuation or spacing.
    """
    raw_value = col("raw_value")
    canonical = col("canonical")
    alphanumeric_label = regexp_replace(canonical, r"[^\p{L}\p{Nd}]", "")
    entries = lookups.table.withColumn("letters", alphanumeric_label)
    remapped = entries.filter(raw_value != canonical).select(
        "lookup_name", raw_value.alias("canonical"), lit(True).alias("chained")
    )
    near_duplicate_flags = entries.groupBy("lookup_name", "letters").agg(
        (F.min(canonical) != F.max(canonical)).alias("near_twin")
    )
    checks = {
        "unreachable": raw_value != normalise_label(raw_value),
        "padded": canonical != strip(canonical),
        "chained": col("chained"),
        "near_twin": col("near_twin"),
    }
    defects = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    entries = skew_join(entries, remapped, ["lookup_name", "canonical"], "left")
    return skew_join(entries, near_duplicate_flags, ["lookup_name", "letters"]).select(
        "lookup_name", "raw_value", explode(defects).alias("defect"), "canonical"
    )


def _get_raw_values(facts: DataFrame, lookup_names: Sequence[str]) -> DataFrame:
    """Unpivot finalised records into one raw value per record and named lookup."""
    value_columns = [
        col(LOOKUP_COLUMNS[name]).cast("string").alias(name) for name in lookup_names
    ]
    finalised = facts.filter(is_final()).select("cod_concessionaria", *value_columns)
    return finalised.unpivot(
        "cod_concessionaria", list(lookup_names), "lookup_name", "typed"
    )


def find_unmapped_labels(
    fact_tables: Iterable[DataFrame],
    lookups: Lookups,
    lookup_names: Sequence[str] = tuple(LOOKUP_COLUMNS),
) -> DataFrame:
    """Return values matching no raw value or label in their lookup, with usage and operator counts.

    Each lookup is checked against the first of ``fact_tables`` that has its source column.
    """
    remaining, sources = list(lookup_names), []
    for df in fact_tables:
        if available := [
            name for name in remaining if LOOKUP_COLUMNS[name] in df.columns
        ]:
            sources.append(_get_raw_values(df, available))
            remaining = [name for name in remaining if name not in available]

    # Pre-aggregate so that normalisation runs on distinct values instead of on every row.
    counts = (
        union_by_name(sources)
        .groupBy("lookup_name", "typed", "cod_concessionaria")
        .count()
    )
    known_values = lookups.table.select(
        "lookup_name", explode(array("raw_value", "canonical")).alias("unmapped_value")
    )
    return (
        counts.groupBy(
            "lookup_name", normalise_label(col("typed")).alias("unmapped_value")
        )
        .agg(
            F.sum("count").alias("uses"),
            count_distinct("cod_concessionaria").alias("concessionaires"),
            bool_or(is_informative(normalise_label(col("typed")))).alias("informative"),
        )
        .filter("informative")
        .drop("informative")
        .join(
            broadcast_if_small(known_values, growth=2),
            ["lookup_name", "unmapped_value"],
            "left_anti",
        )
    )


def _substring_segment(
    column: str, length: Column, index: Column, num_segments: int, shift: Column | int
) -> Column:
    """Return segment ``index`` of an even split of ``length`` characters, offset by ``shift``."""
    start = floor(length * index / num_segments)
    end = floor(length * (index + 1) / num_segments)
    return substring(column, (start + shift + 1).cast("int"), (end - start).cast("int"))


def suggest_mappings(
    unmapped: DataFrame, lookups: Lookups, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmapped value to the closest known spelling within ``max_edits``, if any.

    To avoid an all-pairs comparison, each spelling is split into ``max_edits + 1`` segments. After
    up to ``max_edits`` edits, at least one segment is unchanged and near its original position (Li
    et al., "Pass-Join", 2011), so joining on segments finds every candidate. The edit distance must
    also be less than half the value's length, otherwise all short codes would match each other.
    """
    num_segments = max_edits + 1
    segment_number = col("number")
    inverted_index = (
        lookups.table.withColumn("number", explode(lit(list(range(num_segments)))))
        .withColumn("length", F.length("raw_value"))
        .withColumn(
            "piece",
            _substring_segment(
                "raw_value", col("length"), segment_number, num_segments, 0
            ),
        )
    )
    # Limit the shifts: some unchanged segment has no more edits than segments on each side of it.
    alignments = [
        named_struct(
            *map(
                lit,
                ("longer_by", length_diff, "number", segments_before, "shift", shift),
            )
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for segments_before in range(num_segments)
        for shift in range(-segments_before, segments_before + 1)
        if abs(length_diff - shift) <= max_edits - segments_before
    ]
    candidate_length = F.length("unmapped_value") - col("longer_by")
    segment = _substring_segment(
        "unmapped_value", candidate_length, segment_number, num_segments, col("shift")
    )
    probes = unmapped.select("*", inline(array(*alignments)))
    probes = probes.withColumns({"length": candidate_length, "piece": segment})
    edit_distance = col("edits")
    return (
        probes.join(
            broadcast_if_small(inverted_index, growth=num_segments),
            ["lookup_name", "length", "number", "piece"],
        )
        .withColumn("edits", levenshtein("unmapped_value", "raw_value"))
        .filter(
            (edit_distance <= max_edits)
            & (2 * edit_distance < F.length("unmapped_value"))
        )
        .groupBy("lookup_name", "unmapped_value", "uses")
        .agg(F.min(struct("edits", "raw_value", "canonical")).alias("best"))
        .select("*", "best.*")
        .select(
            "lookup_name", "unmapped_value", "raw_value", "canonical", "edits", "uses"
        )
    )


def _sha256_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges between ``node`` values to connect all spellings at edit distance 1.

    Each spelling generates patterns with one wildcard, either substituted for a character or
    inserted. Two spellings are one edit apart if and only if they share a pattern. Each is linked
    only to the minimum node for that pattern, instead of to all of them. A pattern is encoded as
    the hashes of the prefix and suffix around the wildcard. Hashing is incremental, so time and
    space are linear in the length of the spelling.
    """

    def hash_prefixes(text: str) -> list[bytes]:
        hasher = blake2s(digest_size=16)
        digests = [hasher.digest()]
        for character in text:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    @udf("array<binary>", useArrow=True)
    def generate_patterns(spelling):
        prefixes = hash_prefixes(spelling)
        suffixes = hash_prefixes(spelling[::-1])[::-1]
        return [
            prefix + suffix
            for skip in (0, 1)
            for prefix, suffix in zip(prefixes, suffixes[skip:])
        ]

    patterns = spellings.select(
        "node", explode(generate_patterns("spelling")).alias("pattern")
    )
    shared_patterns = (
        patterns.groupBy("pattern")
        .agg(F.min("node").alias("least"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return skew_join(patterns, shared_patterns, ["pattern"]).select("node", "least")


def count_spellings(facts: DataFrame, column: str) -> DataFrame:
    """Count ``uses`` of each normalised, informative ``spelling`` of a column in finalised rows."""
    counts = facts.filter(is_final()).groupBy(column).count()
    spelling = normalise_label(col(column))
    return (
        counts.groupBy(spelling.alias("spelling"))
        .agg(F.sum(when(is_informative(spelling), col("count"))).alias("uses"))
        .filter(col("uses").isNotNull())
    )


def group_spellings(spellings: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster spellings connected by single edits and map each to the most frequent in its cluster.

    Spellings shorter than ``min_length`` remain singletons, as one edit often gives a different
    name. ``spellings`` is scanned several times, so it should be materialised first.
    """
    nodes = spellings.withColumn("node", _sha256_digest(col("spelling")))
    edges = _build_single_edit_edges(nodes.filter(F.length("spelling") >= min_length))
    members = skew_join(
        nodes, connected_components(edges), ["node"], "left"
    ).withColumn("component", coalesce("component", "node"))
    groups = members.groupBy("component").agg(
        F.min(struct(-col("uses"), "spelling"))["spelling"].alias("canonical"),
        count("*").alias("group_size"),
    )
    return skew_join(members, groups, ["component"]).select(
        "spelling", "uses", "canonical", "group_size"
    )
