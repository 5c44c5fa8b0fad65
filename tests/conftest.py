from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablemimic.operators import sampler, skew, summaries
from tablemimic.plans.profiling import profile_dataset
from tablemimic.session import build_session
from tablemimic.sources.area import Area
from tablemimic.sources.profile_store import ProfileStore
from tests import clinic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task to mirror cluster behaviour.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(data_root, data_dir) -> str:
    """Return the directory of tables with extra nulls and duplicates, falling back to ``data_dir``."""
    dirty_path = data_root / "odd"
    return str(dirty_path) if dirty_path.is_dir() else data_dir


@pytest.fixture
def new_area(spark, tmp_path):
    return lambda name="area": Area(spark, str(tmp_path / name))


@pytest.fixture(params=["fits", "splits"])
def any_size(request, monkeypatch):
    """Run a test with default thresholds, then with low ones that force the large-data code paths."""
    if request.param == "splits":
        monkeypatch.setattr(skew, "TASK_ROWS", 3)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 1)
        monkeypatch.setattr(sampler, "CONSTANT_BYTES", 0)
        monkeypatch.setattr(summaries, "LONG_MIX", 1)
    return request.param


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so a test can inspect row distribution across shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def dataset(spark):
    return clinic.dataset(clinic.field_specs(spark))


@pytest.fixture(scope="session")
def clinic_records(spark, tmp_path_factory) -> Area:
    """Return a storage area with the clinic visits and field specs. Treat it as read-only."""
    area = Area(spark, str(tmp_path_factory.mktemp("records")))
    area.replace("visits", clinic.make_visits(spark))
    area.replace("field_specs", clinic.field_specs(spark))
    return area


@pytest.fixture(scope="session")
def clinic_profile(spark, dataset, clinic_records, tmp_path_factory) -> ProfileStore:
    """Return a store with the profile of the clinic visits. Treat it as read-only."""
    store = ProfileStore(Area(spark, str(tmp_path_factory.mktemp("profile"))))
    profile_dataset(clinic_records, store, dataset)
    return store
