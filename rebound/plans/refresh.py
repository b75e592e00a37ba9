"""Whole-pipeline runs: the full refresh and the mart-only refresh.

``full_refresh`` rebuilds, in dependency order, the CSV landing files, the
four raw tables, the fact table and the four marts. Each step writes a new
version folder and records it in the store's log as a step of the run; the
run switches all nine tables at once with a single commit record at the
end. So:

* a run that fails (for example on a value that does not parse) or is
  stopped leaves the previous complete set of tables current;
* calling it again resumes the newest unfinished run over the same source
  files, reusing the steps it already finished, and ends with the same
  tables as an uninterrupted run;
* running it twice gives the same tables as running it once.

``refresh_marts`` rebuilds only the four marts from the stored fact table,
reading it once: one grouping-sets aggregate computes all four groupings
and is written as a work table of the run, and the marts are cut from it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.operators import marts, staging
from rebound.schemas import (
    FACT_PARTITION_COLUMN,
    FACT_TABLE,
    MART_TABLES,
    RAW_TABLES,
    SOURCE_SCHEMAS,
)
from rebound.plans.warehouse import source_fingerprint
from rebound.sources import csv_io, layout
from rebound.sources.store import COMMITTED, STEP, TableStore, _stamp


def _resumable_run(store: TableStore, prefix: str) -> tuple[str, dict[str, tuple[str, int]]]:
    """The newest unfinished run with this prefix and its finished steps, or
    a new run id."""
    log = store.log()
    committed = {e.run_id for e in log if e.state == COMMITTED}
    runs = [e for e in log if e.run_id.startswith(prefix) and e.run_id not in committed]
    if not runs:
        return prefix + _stamp(), {}
    run_id = runs[-1].run_id
    done = {e.table_name: (e.path, e.row_count) for e in runs if e.run_id == run_id and e.state == STEP}
    return run_id, done


class _Run:
    def __init__(self, store: TableStore, run_id: str, done: dict[str, tuple[str, int]]):
        self.store, self.run_id, self.done = store, run_id, done

    def steps(self, produce: Mapping[str, Callable[[str], int]]) -> dict[str, tuple[str, int]]:
        """Run ``produce[name](path)`` for every step this run has not yet
        finished, then record the finished ones in one log entry.

        The steps of one call are independent, so they are submitted as
        concurrent Spark jobs: a small table's job does not wait for a large
        one's. If a step fails, the others still finish and are recorded
        (a resumed run reuses them) before the error is raised.
        """
        todo = {name: fn for name, fn in produce.items() if name not in self.done}
        if todo:
            paths = {name: self.store.new_folder("runs", self.run_id, name) for name in todo}
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                futures = {name: pool.submit(fn, paths[name]) for name, fn in todo.items()}
            finished, error = [], None
            for name, future in futures.items():
                try:
                    finished.append((name, paths[name], future.result()))
                except BaseException as exc:
                    error = error or exc
            if finished:
                self.store.append_log(finished, run_id=self.run_id, state=STEP)
                self.done.update({n: (p, c) for n, p, c in finished})
            if error is not None:
                raise error
        return {name: self.done[name] for name in produce}

    def commit(self, names: list[str]) -> DataFrame:
        items = [(n, *self.done[n]) for n in names]
        self.store.append_log(items, run_id=self.run_id, state=COMMITTED)
        return self.store.spark.createDataFrame(
            [(n, int(c)) for n, _, c in items], "table_name string, row_count bigint"
        )


def _write(store: TableStore, df: DataFrame, path: str, **kw) -> int:
    return store.write_version(df, "", path=path, **kw)[1]


def full_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    store: TableStore,
    *,
    min_items: int = 10,
    resume: bool = True,
    null_value: str = csv_io.NULL_MARKER,
) -> DataFrame:
    """Rebuild landing files, raw tables, fact table and marts; see module.

    Returns ``(table_name, row_count)`` for the nine stored tables.
    """
    options = hashlib.sha1(f"{min_items}|{null_value}".encode()).hexdigest()[:8]
    prefix = f"refresh-{source_fingerprint(sources)}-{options}-"
    run_id, done = _resumable_run(store, prefix) if resume else (prefix + _stamp(), {})
    run = _Run(store, run_id, done)

    def export(df: DataFrame) -> Callable[[str], int]:
        def run_export(path: str) -> int:
            csv_io.export_csv(df, path, null_value=null_value)
            return df.count()

        return run_export

    landing = run.steps({f"landing.{n}": export(df) for n, df in sources.items()})

    def load(name: str) -> Callable[[str], int]:
        folder = landing[f"landing.{name}"][0]

        def run_load(path: str) -> int:
            loaded = csv_io.load_csv(spark, folder, SOURCE_SCHEMAS[name], null_value=null_value)
            return _write(store, loaded, path)

        return run_load

    raw = run.steps({RAW_TABLES[n]: load(n) for n in sources})
    raw_paths = {n: raw[RAW_TABLES[n]][0] for n in sources}

    def build_fact(path: str) -> int:
        tables = {n: spark.read.schema(SOURCE_SCHEMAS[n]).parquet(p) for n, p in raw_paths.items()}
        fact = staging.stg_order_items(
            tables["order_items"], tables["customer_orders"], tables["products"], tables["users"]
        )
        return _write(
            store,
            layout.clustered_fact(fact),
            path,
            partition_by=[FACT_PARTITION_COLUMN],
            options=layout.write_options(),
        )

    fact_path = run.steps({FACT_TABLE: build_fact})[FACT_TABLE][0]
    _mart_steps(run, store, layout.read_fact(spark, fact_path), min_items)
    return run.commit(list(RAW_TABLES.values()) + [FACT_TABLE] + MART_TABLES)


def _mart_steps(run: _Run, store: TableStore, fact: DataFrame, min_items: int) -> None:
    """Write the four marts from one grouping-sets pass over ``fact``."""
    if all(m in run.done for m in MART_TABLES):
        return
    groups_path = store.new_folder("runs", run.run_id, "work.mart_groups")
    _write(store, marts.four_mart_groups(fact), groups_path)
    tables = marts.split_mart_groups(store.spark.read.parquet(groups_path), min_items)
    run.steps({m: (lambda path, m=m: _write(store, tables[m], path)) for m in MART_TABLES})


def refresh_marts(spark: SparkSession, store: TableStore, *, min_items: int = 10) -> DataFrame:
    """Rebuild the four marts from the stored fact table alone.

    Returns ``(table_name, row_count)`` per mart. The marts switch together
    when all four are written; a failed or stopped run leaves the previous
    marts current.
    """
    entry = store.current(FACT_TABLE)
    if entry is None:
        raise LookupError(f"no stored fact table under {store.root}")
    run = _Run(store, "marts-" + _stamp(), {})
    _mart_steps(run, store, current_fact(store), min_items)
    return run.commit(MART_TABLES)


def month_filter(months: Iterable[dt.date | None]) -> Column:
    """Whether a row's order month is one of these, NULL included; prunes month folders."""
    dates = [m for m in months if m is not None]
    column = F.col(FACT_PARTITION_COLUMN)
    return F.coalesce(column.isin(dates), F.lit(False)) | (column.isNull() if None in months else F.lit(False))


def current_fact(store: TableStore) -> DataFrame:
    """The stored fact table as it is now: its last whole version, with the months that later
    increments replaced (see ``rebound.plans.increment``) read from theirs instead."""
    entries = [e for e in store.log() if e.state == COMMITTED]
    whole = next((e for e in reversed(entries) if e.table_name == FACT_TABLE), None)
    if whole is None:
        raise LookupError(f"no stored fact table under {store.root}")
    replaced = {}
    for e in entries:
        if e.table_name.startswith(f"{FACT_TABLE}/") and e.commit_id > whole.commit_id:
            month = e.table_name.rsplit("/", 1)[1]
            replaced[dt.date.fromisoformat(month) if month != "NULL" else None] = e.path
    fact = layout.read_fact(store.spark, whole.path)
    if not replaced:
        return fact
    parts = [fact.where(~month_filter(list(replaced)))]
    for path in sorted(set(replaced.values())):
        months = [m for m, p in replaced.items() if p == path]
        parts.append(layout.read_fact(store.spark, path).where(month_filter(months)))
    return reduce(DataFrame.union, parts)


def read_table(store: TableStore, name: str) -> DataFrame:
    """A stored table's current version, typed where the schema is known."""
    if name == FACT_TABLE:
        return current_fact(store)
    for src, raw in RAW_TABLES.items():
        if raw == name:
            return store.read(name, SOURCE_SCHEMAS[src])
    return store.read(name)
