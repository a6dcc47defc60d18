import pytest

from funnelwright.llm import queries
from funnelwright.llm.corpus import BROADCAST_VALUES_SETTING
from funnelwright.operators import skew
from funnelwright.session import session_settings


@pytest.fixture(scope="session")
def piece_model() -> str:
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable broadcasting so that small datasets exercise the shuffle joins used for a large corpus."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with session_settings(
        spark,
        {BROADCAST_VALUES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
