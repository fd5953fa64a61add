"""Test that operators return the same results when each file-writing task is killed once and retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from loadledger import build_session
from loadledger.llm import queries
from tests.comparison import get_data_dir
from tests.llm import dying_workers

WRITE_QUERIES = (
    queries.language_model_scores,
    queries.similar_documents,
    queries.stored_token_ids,
)


def results(spark):
    return [
        sorted(map(tuple, query(spark, str(get_data_dir("sf0.001"))).collect()))
        for query in WRITE_QUERIES
    ]


def results_with_deaths(folder):
    spark_conf = {
        "spark.python.daemon.module": dying_workers.__name__,
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[2]),
        f"spark.executorEnv.{dying_workers.CRASH_DIR_ENV_VAR}": str(folder / "deaths"),
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("local[2, 2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return results(spark)


def test_partially_written_files_are_never_read(spark, tmp_path):
    (tmp_path / "deaths").mkdir()
    # The task retry limit is fixed at Spark startup, so this session needs a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retried_results = pool.submit(results_with_deaths, tmp_path).result()
    assert {"block", "trie", "shard"} <= {
        path.name.partition("-")[0] for path in (tmp_path / "deaths").iterdir()
    }
    assert retried_results == results(spark)
