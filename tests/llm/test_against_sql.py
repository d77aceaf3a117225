import duckdb
import pytest

from cohortlens.llm import jobs, sql
from tests.support import assert_same_rows

SQL_BY_JOB = {
    jobs.exact_copies: sql.EXACT_DUPLICATES,
    jobs.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    jobs.repeated_passages: sql.REPEATED_PASSAGES,
    jobs.common_lines: sql.COMMON_LINES,
    jobs.near_copies: sql.NEAR_DUPLICATES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql_on_sample_corpus(spark, medium_dir, job):
    result_df = job(spark, medium_dir)
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_JOB[job])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
