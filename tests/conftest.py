import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from strata.session import build_session
    session = build_session("local[4]", shuffle_partitions=4, app_name="strata-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def to_pandas_sorted(df, keys):
    """Collect a Spark frame to pandas with decimals as floats, sorted by keys."""
    pdf = df.toPandas()
    for c in pdf.columns:
        if pdf[c].dtype == object and len(pdf) and any(type(v).__name__ == "Decimal" for v in pdf[c].dropna()[:5]):
            pdf[c] = pdf[c].astype(float)
    return pdf.sort_values(keys, na_position="last").reset_index(drop=True)
