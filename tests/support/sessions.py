"""SparkSession helpers for tests."""

from contextlib import contextmanager

from tuneloom.session import build_session


def start_test_session(base_dir):
    """Start a local SparkSession that allows two attempts per task.

    The session uses an unusual time zone because no result should depend on that setting.
    """
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    spark = build_session("tuneloom-tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark configuration within a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle(df, metric="shuffleRecordsWritten"):
    """Execute a DataFrame and sum a metric across all shuffles in its physical plan."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()

    def sum_metric(node):
        node_metric = node.metrics().get(metric)
        children = node.children()
        children_total = sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    return sum_metric(plan)
