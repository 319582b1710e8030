"""Test that operators that number rows or write files return the same results after repeated shuffle output loss."""

from ledgerflow.llm import queries, queries_sql
from tests.support.losses import assert_recovers_from_executor_loss

QUERIES = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


def test_queries_recover_from_shuffle_output_loss(scattered, data_root):
    assert_recovers_from_executor_loss(scattered, str(data_root / "sf0.01"), QUERIES)
