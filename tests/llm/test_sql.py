"""Check that the spelling, infilling and chat queries match their reference SQL."""

import pytest

from funnelwright.llm import queries, sql
from funnelwright.llm.chat import audit_chats
from tests.llm.stored_tables import assert_matches_sql, write_edge_case_tables


@pytest.fixture(params=["realistic", "odd"])
def data_dir(request, medium_dir, tmp_path):
    return (
        medium_dir if request.param == "realistic" else write_edge_case_tables(tmp_path)
    )


def test_spelling_variants(spark, data_dir):
    assert_matches_sql(
        queries.spelling_variants(spark, data_dir), sql.SPELLING_GROUPS_SQL, data_dir
    )


def test_infilling(spark, data_dir):
    assert_matches_sql(
        queries.infilling(spark, data_dir), sql.INFILLING_DIGESTS_SQL, data_dir
    )


def test_formatted_chats(spark, data_dir):
    assert_matches_sql(
        audit_chats(queries.formatted_chats(spark, data_dir)),
        sql.CHAT_DIGESTS_SQL,
        data_dir,
    )
