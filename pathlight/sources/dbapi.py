"""A Spark data source for stores that are reached through a Python DB-API 2.0 driver.

Spark's own JDBC source needs a Java driver.  Many row stores and warehouses offer a
Python one, and this source reads through it in parallel.  The range of a numeric
split expression is cut into equal parts.  Each task opens its own connection and
fetches one part in batches.  Filters that Spark pushes down become conditions of
the query, with their values bound as parameters.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

#: Conditions on one column that any store can evaluate.
_COMPARISONS: dict[type, str] = {
    ds.EqualTo: "=", ds.GreaterThan: ">", ds.GreaterThanOrEqual: ">=", ds.LessThan: "<", ds.LessThanOrEqual: "<=",
}
#: Values that compare alike in every store.  Text may follow the store's collation.
_EXACT = (bool, int, dt.date, dt.datetime)
_MARKS = {"qmark": "?", "format": "%s", "pyformat": "%s"}


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def condition(wanted: ds.Filter) -> tuple[str, list] | None:
    """A pushed filter as a condition and its parameters; None for kinds that the store is not asked."""
    if len(getattr(wanted, "attribute", ())) != 1:
        return None
    column = _quoted(wanted.attribute[0])
    if isinstance(wanted, ds.IsNull):
        return f"{column} IS NULL", []
    if isinstance(wanted, ds.IsNotNull):
        return f"{column} IS NOT NULL", []
    if isinstance(wanted, ds.In) and all(isinstance(v, _EXACT) for v in wanted.value):
        return f"{column} IN ({', '.join('?' * len(wanted.value))})", list(wanted.value)
    if type(wanted) in _COMPARISONS and isinstance(wanted.value, _EXACT):
        return f"{column} {_COMPARISONS[type(wanted)]} ?", [wanted.value]
    return None


class _Part(ds.InputPartition):
    """Rows whose split expression lies in [low, high); an open end takes all beyond it, and the first part the nulls."""

    def __init__(self, low: int | None, high: int | None):
        super().__init__((low, high))
        self.low, self.high = low, high


class DbApiReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = schema.fieldNames()
        self.driver = options["driver"]
        self.arguments = json.loads(options.get("arguments", "{}"))
        self.table = options["table"]
        self.split = options.get("split")
        self.parts = int(options.get("parts", "1"))
        self.batch = int(options.get("batch", "10000"))
        self.conditions: list[str] = []
        self.values: list = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for wanted in filters:
            found = condition(wanted)
            if found is None:
                yield wanted
            else:
                self.conditions.append(found[0])
                self.values += found[1]

    def _rows(self, selected: str, more: list[str]) -> Iterator[tuple]:
        """Rows of ``selected`` that meet all conditions, fetched in batches."""
        driver = importlib.import_module(self.driver)
        where = " AND ".join(f"({c})" for c in [*self.conditions, *more])
        query = f"SELECT {selected} FROM {self.table}" + (f" WHERE {where}" if where else "")
        with closing(driver.connect(**self.arguments)) as connection, closing(connection.cursor()) as cursor:
            cursor.execute(query.replace("?", _MARKS[driver.paramstyle]), self.values)
            while rows := cursor.fetchmany(self.batch):
                yield from map(tuple, rows)

    def partitions(self) -> list[ds.InputPartition]:
        if self.split is None or self.parts < 2:
            return [_Part(None, None)]
        low, high = next(self._rows(f"MIN({self.split}), MAX({self.split})", []))
        if low is None:
            return [_Part(None, None)]
        low, width = int(low), int(high) - int(low) + 1
        parts = min(self.parts, width)
        edges = [None, *(low + width * i // parts for i in range(1, parts)), None]
        return [_Part(a, b) for a, b in zip(edges, edges[1:])]

    def read(self, partition: _Part) -> Iterator[tuple]:
        more = []
        if partition.low is not None:
            more.append(f"{self.split} >= {partition.low}")
        if partition.high is not None:
            more.append(f"{self.split} < {partition.high}" + (f" OR {self.split} IS NULL" if partition.low is None else ""))
        return self._rows(", ".join(map(_quoted, self.columns)), more)


class DbApiSource(ds.DataSource):
    """Format ``dbapi``.  Needs a schema, and reads only its columns.

    Options: ``driver``, the driver's module; ``arguments``, those of its ``connect`` as
    JSON; ``table``, a table or parenthesised query; ``split``, an integer expression
    that deals the rows to ``parts`` tasks; ``batch``, the rows fetched at a time.
    """

    @classmethod
    def name(cls) -> str:
        return "dbapi"

    def reader(self, schema: StructType) -> DbApiReader:
        return DbApiReader(schema, self.options)
