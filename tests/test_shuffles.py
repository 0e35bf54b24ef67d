"""What tasks hold and move when rows are shuffled."""

from lotcast.session import use_utc


def test_shuffles_write_rows_at_once(spark):
    # Spark collects a task's rows before it writes them if there are more partitions than this.
    most = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    assert int(use_utc(spark).conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) <= most
