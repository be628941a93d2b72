"""Landed web-service responses: usability, quarantine and conversion to table rows.

A response body is JSON ``{"resource", "parameters", "resultSets": [{"name",
"headers": [...], "rowSet": [[...], ...]}, ...]}``. Only the first result set
is used. Values are matched to table columns by header name (case-insensitive)
and cast to the column type; numbers pass through DOUBLE so '2.0' becomes 2,
and NaN becomes NULL. Request keys stored beside the body (team_id, season,
game_id) override values in the payload.

Everything here is column expressions over the responses table: parsing runs
on the executors, one body at a time, and no body passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAME_LOGS = "leaguegamefinder"
DASHBOARDS = "teamdashboardbygeneralsplits"
BOX_SCORES = "boxscoretraditionalv2"

REQUEST_KEYS = ["team_id", "season", "game_id"]

_RESULT_SETS = T.StructType([T.StructField("resultSets", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("rowSet", T.ArrayType(T.ArrayType(T.StringType()))),
])))])

# Feed header names that differ from our column names.
HEADER_ALIASES = {"turnover": "TO"}


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before per-row heavy work.

    A few large landed files can arrive as fewer partitions than the cluster
    has cores; then the rows are spread by key. A scan that is already wide
    is left as it is, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "response_id")
    return df


def classify(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when usable) and the first result set's ``headers`` and ``rows``.

    Reasons: 'null_body', 'empty' (only white space), 'not_json' and
    'no_result_set' (no resultSets array whose first element has a headers
    array and a rowSet array). A first set with no rows is usable. Numbers in
    the rows parse into their JSON text, so no value is rounded here.
    """
    body = F.col("body")
    first = F.get(F.from_json(body, _RESULT_SETS, {"allowSingleQuotes": "false"})["resultSets"], F.lit(0))
    # the parser stops after the first value, so what follows it, like an error page or a second body, is looked
    # for by reading the body as the first of two values of an array
    ends = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))
    with_set = spread(responses).withColumn("_first", first)
    has_set = (F.col("_first").isNotNull() & F.col("_first.headers").isNotNull()
               & F.col("_first.rowSet").isNotNull())
    # usable bodies are decided by the one typed parse; only the rest are
    # parsed again to tell text that is not JSON from JSON without a result set
    reason = (F.when(has_set & ends, F.lit(None).cast("string"))
              .when(body.isNull(), F.lit("null_body"))
              .when(F.trim(body, F.lit(" \t\r\n")) == "", F.lit("empty"))
              .when(has_set | F.try_parse_json(body).isNull(), F.lit("not_json"))
              .otherwise(F.lit("no_result_set")))
    return (with_set.withColumn("reason", reason)
            .withColumn("headers", F.when(F.col("reason").isNull(),
                                          F.transform("_first.headers", lambda h: F.upper(h))))
            .withColumn("rows", F.when(F.col("reason").isNull(), F.col("_first.rowSet")))
            .drop("_first", "body"))


def classify_once(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """:func:`classify`, materialised in the shared checkpoint folder.

    Jobs that use the parsed responses more than once (quarantine and load)
    parse every body once; the checkpoint also cuts the lineage back to the
    raw bodies, so a lost executor does not force a re-parse.
    """
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == endpoint)
    return classify(responses).checkpoint(eager=True)


def usable(classified: DataFrame, endpoint: str) -> DataFrame:
    return classified.where((F.col("endpoint") == endpoint) & F.col("reason").isNull())


def quarantined(classified: DataFrame, endpoint: str | None = None) -> DataFrame:
    bad = classified.where(F.col("reason").isNotNull())
    if endpoint:
        bad = bad.where(F.col("endpoint") == endpoint)
    return bad.select("response_id", "endpoint", *REQUEST_KEYS, "fetched_at", "status", "reason")


def latest_per_key(responses: DataFrame, keys: list[str]) -> DataFrame:
    """The latest-fetched response per request key (ties: greater response_id).

    ``max_by`` in a grouped aggregation keeps one candidate per key in each
    map task before the shuffle, so retried requests cost little.
    """
    cols = [c for c in responses.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("_r")
    return responses.groupBy(*keys).agg(best).select(*keys, "_r.*")


def _value(pos_col: str) -> Column:
    pos = F.col(pos_col)
    return F.when(pos > 0, F.element_at(F.col("row"), pos))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        d = text.try_cast("double")
        return F.when(~F.isnan(d), d).try_cast(dtype)
    if isinstance(dtype, T.DoubleType):
        d = text.try_cast("double")
        return F.when(~F.isnan(d), d)
    return text.try_cast(dtype)


def explode_rows(responses: DataFrame, schema: T.StructType, overrides: dict[str, Column],
                 keep: list[str] = (), strict: bool = False) -> DataFrame:
    """One output row per rowSet entry, typed to ``schema``.

    With ``strict``, a header that is no column of ``schema`` fails the job.

    ``overrides`` give columns taken from the request rather than the payload;
    columns the payload lacks are NULL. ``keep`` carries request columns along.
    """
    wanted = [f for f in schema.fields if f.name not in overrides]
    if strict:
        known = F.array(*(F.lit(HEADER_ALIASES.get(f.name, f.name).upper()) for f in schema.fields))
        unknown = F.array_except("headers", known)
        message = F.concat(F.lit("unknown columns: "), F.array_join(unknown, ", "))
        responses = responses.withColumn("rows", F.when(F.size(unknown) > 0, F.raise_error(message))
                                         .otherwise(F.col("rows")))
    # header positions are looked up once per response, not once per row
    positions = [F.array_position(F.col("headers"), HEADER_ALIASES.get(f.name, f.name).upper())
                 .cast("int").alias(f"_p_{f.name}") for f in wanted]
    located = responses.select(*keep, "rows", *positions, *[
        v.alias(f"_o_{k}") for k, v in overrides.items()])
    pos_names = [f"_p_{f.name}" for f in wanted]
    exploded = located.select(*keep, *pos_names, *[f"_o_{k}" for k in overrides],
                              F.explode("rows").alias("row"))
    cols = []
    for f in schema.fields:
        if f.name in overrides:
            cols.append(F.col(f"_o_{f.name}").cast(f.dataType).alias(f.name))
        else:
            cols.append(_typed(_value(f"_p_{f.name}"), f.dataType).alias(f.name))
    return exploded.select(*keep, *cols)
