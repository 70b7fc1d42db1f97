"""The list of a collection's generations, and streams that publish over what a name held."""

from docweave.plans import catalog_jobs, stream_jobs
from docweave.sinks.generations import generation_history, publish, published_generation, write_generation


def test_history_lists_marked_generations_only(spark):
    first = write_generation(spark.range(3), "hist_b", "hist")
    publish(spark, "hist", "hist_b", first)
    second = write_generation(spark.range(0), "hist_a", "hist")
    publish(spark, "hist", "hist_a", second, drop_replaced=False)
    write_generation(spark.range(5), "hist_a__state")
    write_generation(spark.range(5), "history_x", "history")
    rows = [(r.generation_no, r.generation, r.n_rows, r.is_live) for r in generation_history(spark, "hist").collect()]
    assert rows == [(1, "hist_b", 3, False), (2, "hist_a", 0, True)]


def test_rebuild_stream_rebuild_leaves_one_generation(spark, data_root):
    base = f"{data_root}/sf0.001"
    catalog_jobs.rebuild_collection(spark, base)
    loaded = published_generation(spark, "goods")
    stream_jobs.stream_apply_changes(spark, base)
    streamed = published_generation(spark, "goods")
    assert streamed != loaded and not spark.catalog.tableExists(loaded)
    catalog_jobs.rebuild_collection(spark, base)
    assert not spark.catalog.tableExists(streamed)


def test_stream_replaces_a_plain_table(spark, data_root):
    spark.sql("DROP VIEW IF EXISTS goods")
    spark.range(1).write.saveAsTable("goods")
    n = stream_jobs.stream_apply_changes(spark, f"{data_root}/sf0.001").count()
    assert n > 1 and published_generation(spark, "goods")
