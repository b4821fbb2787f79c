"""The registry's legacy format: JSON files, each holding one object that maps source ids to user ids."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinmart.operators.ordered import OrderedGroups, exclusive_running_sum
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.sources import files
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import empty_registry
from kinmart.sources.tables import CorruptTableError

ENTRIES_PER_FILE = 20_000

# Spark's JSON parser ignores trailing text and coerces numbers to strings, so members are also validated by regex.
_STRING_PATTERN = r'\s*+"(?:[^"\\]++|\\.)*+"\s*+'
_MEMBER_PATTERN = f"{_STRING_PATTERN}:{_STRING_PATTERN}"
_QUOTES_PER_MEMBER = 4
_OPENING, _CLOSING = r"\A\s*+\{", r"\}\s*+\z"
_MEMBER_OR_EMPTY_PATTERN = (
    rf"\A(?:{_OPENING})?+{_MEMBER_PATTERN}(?:{_CLOSING}|\z)|{_OPENING}\s*+{_CLOSING}"
)
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zstd?)\z"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return F.is_valid_utf8(text) & text.rlike(pattern)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as comma-delimited pieces.

    Each row has the piece's ``text``, its ``file`` and ``block``, and a ``number`` that is sequential within the block.
    """
    text = F.col("value")
    metadata = F.col("_metadata")
    raw_pieces = spark.read.options(**files.READ_OPTIONS).text(path, lineSep=",")
    return raw_pieces.select(
        metadata["file_path"].alias("file"),
        metadata["file_size"].alias("file_size"),
        metadata["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("number"),
        text.alias("text"),
        _matches_pattern(text, rf"\A{_MEMBER_PATTERN}\z").alias("is_member"),
    )


def _reassemble_fragments(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Reassemble fragments into members, returning each ``text`` with its ``first`` and ``last`` piece position.

    Fragments are pieces that are not a member on their own. A member has four unescaped quotes, so the running count
    of those before a fragment identifies the member it belongs to.
    """
    preceding_pieces = F.sum("pieces").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("pieces")
    offsets = blocks.select(
        "file", "block", (preceding_pieces - F.col("start")).alias("shift")
    )
    indexed = lookup(fragments, offsets, ["file", "block"]).withColumn(
        "place", F.col("number") + F.col("shift")
    )
    quote_count = F.regexp_count(F.regexp_replace("text", r"\\.", ""), F.lit('"'))
    with_quote_counts = (
        OrderedGroups.of(materialize_if_large(indexed), ["file"], [F.asc("place")])
        .scan(quotes=exclusive_running_sum(quote_count))
        .rows()
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ","
    )
    members = with_quote_counts.groupBy(
        "file", F.floor(F.col("quotes") / _QUOTES_PER_MEMBER).alias("member")
    )
    return members.agg(
        text.alias("text"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.count("*").alias("parts"),
    )


def _find_first_malformed_file(reassembled: DataFrame, blocks: DataFrame) -> str | None:
    """Return the first file in path order that is not a single JSON object of comma-separated members, or None."""
    text, first, last = map(F.col, ("text", "first", "last"))
    file_totals = blocks.groupBy("file", "file_size").agg(
        *(F.sum(name).alias(name) for name in ("pieces", "bytes"))
    )
    is_file_start = first == 0
    is_file_end = last == F.col("pieces") - 1
    is_valid = _matches_pattern(text, _MEMBER_OR_EMPTY_PATTERN) & (
        last - first + 1 == F.col("parts")
    )
    is_valid &= (text.rlike(_OPENING) == is_file_start) & (
        text.rlike(_CLOSING) == is_file_end
    )
    # The reader emits no row after a trailing comma, so it can only be detected from the file size.
    unread_bytes = F.col("file_size") - F.col("bytes") - F.col("pieces") + 1
    is_valid &= unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES) | F.col("file").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    is_well_formed = (
        F.every(is_valid) & F.some(is_file_start) & F.some(is_file_end)
    ).alias("is_whole")
    valid_files = (
        lookup(reassembled, file_totals, ["file"])
        .groupBy("file")
        .agg(is_well_formed)
        .where("is_whole")
    )
    return (
        file_totals.join(valid_files, "file", "left_anti").agg(F.min("file")).first()[0]
    )


def _read_json_members(spark: SparkSession, path: str) -> DataFrame:
    """Read each member as its own ``json`` object, so a large file splits across tasks regardless of formatting.

    Files are split at every comma. Most pieces are then complete members and are not shuffled here. The rest are
    each file's first and last pieces, and fragments of members with a comma inside a string.
    """
    pieces = materialize(_pieces(spark, path))
    blocks = pieces.groupBy("file", "file_size", "block").agg(
        F.min("number").alias("start"),
        F.count("*").alias("pieces"),
        F.sum(F.octet_length("text")).alias("bytes"),
    )
    blocks = materialize(blocks)
    reassembled = materialize(
        _reassemble_fragments(pieces.where(~F.col("is_member")), blocks)
    )
    if malformed_file := _find_first_malformed_file(reassembled, blocks):
        raise CorruptTableError(f"damaged registry file {malformed_file}")
    without_braces = reassembled.select(
        F.regexp_replace("text", f"{_OPENING}|{_CLOSING}", "")
    )
    members = pieces.where("is_member").select("text").union(without_braces)
    return members.select(F.concat(F.lit("{"), "text", F.lit("}")).alias("json"))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id`` and ``userid`` from a legacy file or folder. Return an empty registry if there are no files.

    A malformed file raises an error, and an id mapped to two user ids fails any job on the result. Silently
    dropping entries would cause existing users to be assigned new ids.
    """
    file_sizes = files.list_folder(spark, path)
    if not file_sizes:
        return empty_registry(spark)
    if empty_files := [name for name, size in file_sizes.items() if size == 0]:
        raise CorruptTableError(f"registry file {min(empty_files)} in {path} is empty")
    members = F.from_json("json", "map<string, string>", {"mode": "FAILFAST"})
    entries = _read_json_members(spark, path).select(
        F.explode(members).alias("id", "userid")
    )
    conflict_error = F.raise_error(
        F.concat(F.lit("two person ids are registered for "), "id")
    )
    unique_userid = F.when(
        F.min("userid") == F.max("userid"), F.min("userid")
    ).otherwise(conflict_error)
    return entries.groupBy("id").agg(unique_userid.alias("userid"))


def write_registry(
    registry: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write the registry to a new folder in the legacy format, for systems that still read it.

    Ids are unique, so hashing assigns about ``entries_per_file`` to each file. An empty registry produces no files.
    """
    file_count = ceil(registry.count() / entries_per_file)
    if file_count == 0:
        return
    members = F.map_from_entries(F.collect_list(F.struct("id", "userid")))
    json_text = F.to_json(members, {"writeNonAsciiCharacterAsCodePoint": "true"})
    json_objects = registry.groupBy(F.pmod(F.xxhash64("id"), F.lit(file_count))).agg(
        json_text.alias("json")
    )
    json_objects.select("json").write.option("maxRecordsPerFile", 1).text(folder)
