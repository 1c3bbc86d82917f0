"""Parse JSON messages with a fixed schema, from files or any source with a ``value`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitide.functions.strict_json import (
    extract_document,
    is_well_typed,
    parse_document,
)
from civitide.operators.conform import ConformResult, ValidationRule, validate_rows
from civitide.operators.fence import with_fenced
from civitide.operators.joins import lookup
from civitide.operators.social.feed import cast_to_table_types
from civitide.schemas import LONG, POST, RAW_TABLES, WIRE_POST, record
from civitide.scratch import materialize


def decode(messages: DataFrame, schema: StructType) -> ConformResult:
    """Replace the JSON ``value`` column (string or binary) with the fields of ``schema``.

    Other columns are preserved, so a message broker stream can be passed in directly. Missing
    keys become null. Messages that are not a single complete, well-typed object are rejected.
    """
    return _split_valid_and_rejected(_parse_messages(messages, schema))


def read_json_files(
    spark: SparkSession, path: str, schema: StructType
) -> ConformResult:
    """Read a directory of JSON files, rejecting malformed records along with their file path.

    Each file is either JSON Lines or a single multiline object. All files are parsed line by
    line first, so a malformed line never invalidates another. A file is reparsed as multiline
    only if it is enclosed in braces and no line is a valid object, except indented, nested ones.
    """
    lines_df = spark.read.text(str(path)).selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    lines_df = _parse_messages(lines_df.filter(r"value RLIKE r'\S'"), schema)
    is_jsonl_record = F.expr("_readable AND startswith(value, '{')")
    lines_df = materialize(
        lines_df.withColumn("value", F.when(~is_jsonl_record, F.col("value")))
    )

    is_multiline = r"""every(value IS NOT NULL) AND NOT every(_readable)
        AND min_by(value RLIKE r'\A\s*\{', place) AND max_by(value RLIKE r'\}\s*\z', place)"""
    multiline_files_df = (
        lines_df.groupBy("file")
        .agg(F.expr(is_multiline).alias("is_one"))
        .filter("is_one")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    multiline_df = materialize(
        lookup(
            lines_df.filter("value IS NOT NULL"),
            multiline_files_df,
            "file",
            "left_semi",
        )
        .groupBy("file")
        .agg(F.array_join(sorted_lines, "\n").alias("value"))
        .transform(_parse_messages, schema)
        .filter("_readable")
    )
    single_line_df = lines_df.drop("place").join(
        multiline_df.select("file"), "file", "left_anti"
    )
    valid_df, rejected_df = _split_valid_and_rejected(
        single_line_df.unionByName(multiline_df)
    )
    return ConformResult(valid_df.drop("file"), rejected_df)


def read_post_files(spark: SparkSession, path: str) -> ConformResult:
    """Read wire-format JSON posts and cast them to the post table schema, keeping duplicates."""
    posts_df, rejected_df = read_json_files(spark, path, WIRE_POST)
    return ConformResult(cast_to_table_types(posts_df.to(POST)), rejected_df)


def read_post_archive(spark: SparkSession, path: str) -> ConformResult:
    """Read wire-format JSON posts as raw post feed messages with no received timestamp.

    A post without a ``seq_no`` gets a negative one derived from its content hash. It therefore
    never supersedes a sequenced message of the same version, and is stable across reads.
    """
    posts_df, rejected_df = read_json_files(spark, path, record(WIRE_POST, seq_no=LONG))
    fallback_seq_no = -1 - F.shiftrightunsigned(
        F.xxhash64(F.to_json(F.struct(*WIRE_POST.names))), 1
    )
    sequenced_df = with_fenced(
        posts_df, {"seq_no": F.coalesce("seq_no", fallback_seq_no)}
    )
    return ConformResult(sequenced_df.to(RAW_TABLES["posts"]), rejected_df)


def _parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    parsed = F.col("_parsed")
    is_valid = is_well_typed(parsed, schema) & parsed["body"].isNotNull()
    return (
        messages.withColumn(
            "_parsed", parse_document(F.col("value").cast("string"), schema)
        )
        .withColumns(
            {"_readable": is_valid, "_record": extract_document(parsed, schema)}
        )
        .drop("_parsed")
    )


def _split_valid_and_rejected(parsed_df: DataFrame) -> ConformResult:
    valid_df, rejected_df = validate_rows(
        parsed_df, [ValidationRule("value", "unreadable", "NOT _readable")]
    )
    valid_df = (
        valid_df.drop("value", "_readable").select("*", "_record.*").drop("_record")
    )
    return ConformResult(valid_df, rejected_df.drop("_readable", "_record"))
