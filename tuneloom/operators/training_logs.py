"""Parse training logs to recover metrics, best epochs and learning rates.

Log lines are deduplicated to one row per run and epoch before any grouping by run, so a run with
excessive logging contributes only one row per epoch and does not skew later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    get,
    inline,
    lit,
    nanvl,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    try_element_at,
    unix_seconds,
    when,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.functions.times import format_iso_timestamp

# The text that precedes each metric in a log line.
METRIC_MARKERS = {
    "train:loss": "Loss: ",
    "train:hr10": "HR@10: ",
    "train:ndcg10": "NDCG@10: ",
}

_DECIMAL = r"\d+(?:\.\d*)?|\.\d+"
_EPOCH_LINE_PATTERN = rf"Epoch (\d+)/\d+ - Loss: (nan|{_DECIMAL}) - HR@10: ({_DECIMAL}) - NDCG@10: ({_DECIMAL})"


def extract_metrics(logs: DataFrame) -> DataFrame:
    """Return one row per log line and metric found in it, including on non-epoch lines."""
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            regexp_extract("message", f"{marker}([0-9.]+)", 1)
            .try_cast("double")
            .alias("value"),
        )
        for metric, marker in METRIC_MARKERS.items()
    )
    return (
        logs.withColumn(
            "epoch", regexp_extract("message", _EPOCH_LINE_PATTERN, 1).try_cast("int")
        )
        .select("log_id", "run_name", "epoch", inline(array(*metric_structs)))
        .filter(col("value").isNotNull())
        .select("log_id", "metric", "run_name", "epoch", "value")
        .distinct()
    )


def epoch_history(logs: DataFrame) -> DataFrame:
    """Return the latest metrics per run and epoch, deduplicating epochs repeated after a restart."""
    # Match the regex once, then read each value from its fixed token position.
    tokens = split(regexp_extract("message", _EPOCH_LINE_PATTERN, 0), " ")

    def parse_token(index: int) -> Column:
        return get("words", index).try_cast("double")

    epoch_metrics = struct(
        "logged_at",
        "log_id",
        nanvl(parse_token(4), lit(None)).alias("loss"),
        parse_token(7).alias("hr_10"),
        parse_token(10).alias("ndcg_10"),
    )
    epoch = substring_index(get("words", 1), "/", 1).try_cast("int")
    return (
        logs.filter(col("message").contains("Epoch "))
        .withColumn("words", evaluate_once(tokens))
        .groupBy("run_name", epoch.alias("epoch"))
        .agg(F.max(epoch_metrics).alias("latest"))
        .filter(col("epoch").isNotNull())
        .select(
            "run_name",
            "epoch",
            "latest.loss",
            "latest.hr_10",
            "latest.ndcg_10",
            "latest.logged_at",
        )
    )


def flatten_history(history: DataFrame) -> DataFrame:
    """Cast the epoch history to the dashboard schema: float metrics and an ISO timestamp string."""
    return history.select(
        "run_name",
        "epoch",
        *(col(name).cast("float") for name in ("loss", "hr_10", "ndcg_10")),
        format_iso_timestamp(unix_seconds("logged_at")).alias("timestamp"),
    )


def replay_early_stopping(history: DataFrame, patience: int = 5) -> DataFrame:
    """Return each run's best and stop epochs, stopping `patience` + 1 epochs after the best HR@10."""
    best_epoch = F.max(when(col("is_record"), col("epoch")).otherwise(0)).over(
        _epoch_window(0)
    )
    flagged_epochs = (
        history.withColumn(
            "is_record", col("hr_10") > coalesce(_previous_best_hit_rate(), lit(0.0))
        )
        .withColumn("best_epoch", best_epoch)
        .withColumn("fires", col("epoch") - col("best_epoch") > patience)
        .withColumn("walked", count_if("fires").over(_epoch_window(-1)) == 0)
    )

    def max_until_stop(column: str) -> Column:
        return F.max(when(col("walked"), col(column)))

    return flagged_epochs.groupBy("run_name").agg(
        max_until_stop("hr_10").alias("best_hr"),
        max_until_stop("best_epoch").alias("best_epoch"),
        count_if(col("walked") & col("is_record")).cast("int").alias("checkpoints"),
        max_until_stop("epoch").alias("stop_epoch"),
        bool_or("fires").alias("stopped_early"),
        count("*").cast("int").alias("epochs_logged"),
    )


def replay_learning_rates(
    history: DataFrame,
    initial_rate: float = 0.001,
    patience: int = 3,
    factor: float = 0.5,
    threshold: float = 1e-4,
) -> DataFrame:
    """Return each epoch's learning rate under a reduce-on-plateau schedule.

    The rate is reduced after `patience` + 1 epochs without a relative HR@10 improvement above
    `threshold`. Whether an epoch counts as an improvement depends on which earlier epochs did, so
    that step is sequential. Only a new running maximum can qualify, so the fold covers just those
    epochs and the rest uses window functions.
    """

    def append_if_improved(acc: Column, candidate: Column) -> Column:
        within_threshold = candidate["hr_10"] <= try_element_at(acc, lit(-1))[
            "hr_10"
        ] * (1 + threshold)
        return when(within_threshold, acc).otherwise(array_append(acc, candidate))

    candidates = sort_array(collect_list(struct("epoch", "hr_10")))
    initial_acc = array().cast("array<struct<epoch: int, hr_10: double>>")
    improved_epochs = (
        history.withColumn("best_before", _previous_best_hit_rate())
        .filter(col("best_before").isNull() | (col("hr_10") > col("best_before")))
        .groupBy("run_name")
        .agg(aggregate(candidates, initial_acc, append_if_improved).alias("gains"))
        .select("run_name", explode_outer("gains.epoch").alias("epoch"))
        .withColumn("gain", lit(True))
    )

    last_improved_step = F.max(when(col("gain"), col("step"))).over(_epoch_window(0))
    num_reductions = count_if("reduced").over(_epoch_window(-1))
    return (
        history.join(improved_epochs, ["run_name", "epoch"], "left")
        .withColumn("step", count("*").over(_epoch_window(0)))
        .withColumn("flat", col("step") - last_improved_step)
        .withColumn("bad_epochs", (col("flat") % (patience + 1)).cast("int"))
        .withColumn("reduced", (col("flat") > 0) & (col("bad_epochs") == 0))
        .withColumn("learning_rate", initial_rate * F.pow(lit(factor), num_reductions))
        .select("run_name", "epoch", "learning_rate", "bad_epochs", "reduced")
    )


def _epoch_window(end: int) -> WindowSpec:
    """Return a per-run window from the first epoch to the current (0) or previous (-1) row."""
    by_epoch = Window.partitionBy("run_name").orderBy("epoch")
    return by_epoch.rowsBetween(Window.unboundedPreceding, end)


def _previous_best_hit_rate() -> Column:
    return F.max("hr_10").over(_epoch_window(-1))
