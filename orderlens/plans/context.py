"""Shared inputs of the marketplace reports for one session and data folder.

Reports over the same folder share the typed raw tables, the order-line fact,
the model frame and the predictions.  Each is saved once on first use
as Parquet in the folder that the cluster shares: later reports read only the
columns and rows they need, and a lost executor costs a re-read of files
rather than a rebuild from the raw tables.  The fact is saved as the table
``order_lines``.  When files of the raw tables change, everything is built anew.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.features import add_features
from orderlens.operators.models import SETTINGS, score, train
from orderlens.operators.order_lines import order_lines_from_sources, wide_order_lines
from orderlens.operators.training import model_frame, stand_in_predictions
from orderlens.sources.marketplace import Marketplace, load_marketplace
from orderlens.sources.scratch import saved
from orderlens.sources.warehouse import Warehouse


FACT_TABLE = "order_lines"


class OrderData:
    """Inputs for reports over one data folder, each built and materialized on first use.

    ``load`` reads the raw tables from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 load: Callable[[SparkSession, str], Marketplace] = load_marketplace):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._load = load
        self._built: dict[str, object] = {}
        self._lock = threading.RLock()

    def _once(self, name: str, build):
        """Build a shared input once, even when several threads ask for it together."""
        with self._lock:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    @property
    def market(self) -> Marketplace:
        return self._once("market", lambda: self._load(self.spark, self.folder))

    def wide(self) -> DataFrame:
        return wide_order_lines(self.market)

    @property
    def fact(self) -> DataFrame:
        """The order-line fact: cleaned lines with the derived columns, saved as table ``order_lines``."""
        return self._once("fact", lambda: self._save_fact(add_features(order_lines_from_sources(self.market))))

    def _save_fact(self, rows: DataFrame) -> DataFrame:
        fact = self.warehouse.save(rows, FACT_TABLE)
        self._built["fact_version"] = self.warehouse.current(FACT_TABLE)
        return fact

    def published_fact(self) -> DataFrame:
        """The fact, saved once more only if another folder's has taken its place as table."""
        with self._lock:
            fact = self.fact
            if self.warehouse.current(FACT_TABLE) != self._built["fact_version"]:
                fact = self._built["fact"] = self._save_fact(fact)
            return fact

    @property
    def frame(self) -> DataFrame:
        """Fact lines with split, training statistics, inputs, label and weight."""
        return self._once("frame", lambda: saved(model_frame(self.fact)))

    @property
    def stand_in(self) -> DataFrame:
        return self._once("stand_in", lambda: stand_in_predictions(self.frame))

    def model(self, kind: str) -> PipelineModel:
        """The fitted delay model of ``kind`` ('gbt' or 'rf'), trained once per session and folder."""
        return self._once(f"model:{kind}", lambda: train(self.frame, SETTINGS[kind]))

    def predictions(self, kind: str) -> DataFrame:
        """Test-line predictions of the ``kind`` model, materialized for their several consumers."""
        return self._once(f"predictions:{kind}",
                          lambda: saved(score(self.model(kind), self.frame)))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.of(self.spark)


_lock = threading.Lock()
_cache: dict[tuple[int, str], tuple[OrderData, list]] = {}


def _stopped(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext._jsc.sc().isStopped()
    except Exception:
        return False


def _file_state(spark: SparkSession, folder: str) -> list[tuple[str, int, int, int]]:
    """Name, bytes, number of files and modification time of every table in ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    state = []
    for status in store.listStatus(path):
        size = store.getContentSummary(status.getPath())
        state.append((status.getPath().getName(), size.getLength(), size.getFileCount(), status.getModificationTime()))
    return sorted(state)


def order_data(spark: SparkSession, folder: str) -> OrderData:
    """The shared inputs for ``folder`` in this session, built on first use and after its files change."""
    key, state = (id(spark), folder.rstrip("/")), _file_state(spark, folder)
    with _lock:
        data, seen = _cache.get(key, (None, None))
        if data is None or seen != state or data.spark is not spark or _stopped(spark):
            data = OrderData(spark, folder)
            _cache[key] = (data, state)
        return data
