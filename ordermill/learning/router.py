"""A question routing classifier trained on the planner's logged replies, as a better fallback than the keyword rule."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
)

from ordermill.functions.dates import timestamp_to_date
from ordermill.learning.holdout import days_before_latest
from ordermill.operators.routing import TOOLS, keyword_tool, extract_tool_names
from ordermill.sources.warehouse import read_table

TEST_DAYS = 21
HASH_BUCKETS = 2**16
SMOOTHING = 0.1
# Questions with more terms than this are down-weighted in training, so that pasted tables don't dominate.
FULL_WEIGHT_TERMS = 10

# A term is a word, or a single Thai, kana or Han character, since these scripts don't separate words with spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_TERM_PATTERN = (
    rf"[{_UNSPACED_SCRIPT_RANGES}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+"
)


def question_router_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the planner's first tool with the keyword and model predictions per request over the last three weeks."""
    requests = read_table(spark, data_dir, "ask_requests")
    is_test = timestamp_to_date("asked_at") > days_before_latest(
        requests, timestamp_to_date("asked_at"), TEST_DAYS
    )
    labelled_df = requests.withColumn(
        "label", get(extract_tool_names(col("planner_reply")), 0)
    )
    return with_predicted_tool(
        labelled_df.filter(is_test), labelled_df.filter(~is_test).dropna(subset="label")
    ).select(
        "request_id",
        "label",
        keyword_tool(col("question")).alias("keyword_tool"),
        "predicted_tool",
    )


def with_predicted_tool(requests: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_tool`` using a naive Bayes model trained on the question terms and ``label`` in ``train_df``.

    Term frequencies are binary. Fall back to the keyword rule if there is no training data.
    """
    (train_labels,) = train_df.agg(collect_set("label")).first()
    if not train_labels:
        return requests.withColumn("predicted_tool", keyword_tool(col("question")))
    tools = lit([tool for tool in TOOLS if tool in train_labels])
    indexed_df = train_df.withColumn(
        "tool_number", array_position(tools, col("label")) - 1
    )
    model = NaiveBayes(
        labelCol="tool_number", weightCol="weight", smoothing=SMOOTHING
    ).fit(_with_features(indexed_df))
    predicted_tool = get(tools, col("prediction").cast("int")).alias("predicted_tool")
    return model.transform(_with_features(requests)).select(
        *requests.columns, predicted_tool
    )


def _extract_terms(question: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(question), lit(_TERM_PATTERN), 0))


def _with_features(requests: DataFrame) -> DataFrame:
    tokenized_df = requests.withColumn("terms", _extract_terms(col("question")))
    effective_length = greatest(size("terms"), lit(FULL_WEIGHT_TERMS))
    weighted_df = tokenized_df.withColumn(
        "weight", FULL_WEIGHT_TERMS / effective_length
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    ).transform(weighted_df)
