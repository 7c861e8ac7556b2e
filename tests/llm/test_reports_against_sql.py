import duckdb
import pyarrow as pa
import pytest

from curbcast.llm import queries
from curbcast.llm.datasets import read_corpus
from tests.comparison import assert_same_rows
from tests.llm import test_decontamination, test_lines
from tests.llm.corpora import documents, make_df

REPORTS = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.common_lines: queries.COMMON_LINES_SQL,
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_corpus")
    short_docs = [
        row
        for row in test_lines.CORPUS + test_decontamination.CORPUS
        if len(row[1] or "") < 30_000
    ]
    documents(spark, short_docs).write.parquet(str(folder / "documents.parquet"))
    benchmark_df = make_df(
        spark, test_decontamination.BENCHMARK, test_decontamination.BENCHMARK_SCHEMA
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, folders, odd_folder, report, odd):
    folder = odd_folder if odd else folders["medium"]
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_corpus(spark, folder, name).toArrow())
        assert_same_rows(
            report(spark, folder), pa.table(connection.sql(REPORTS[report]))
        )
