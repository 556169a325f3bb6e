"""Incrementally update a clean table from a stream of scraped rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.operators.cleaning import (
    FILL_GROUP,
    FILLED_FIELDS,
    to_clean_table,
    filter_valid_rows,
    impute_missing,
    get_repairable_fields,
)
from rankcast.operators.joins import stack, union_by_kind
from rankcast.operators.reconcile import reconcile_scraped
from rankcast.schemas import FIELDS, QUALI, RACE_KEY
from rankcast.sources.workspace import materialize
from rankcast.streaming.job import IncrementalJob
from rankcast.streaming.store import TableSpec

# Stored rows are read in blocks of this many source positions. ``stretch`` is the block ID.
ROWS_PER_BLOCK = 1024


class IncrementalCleaning(IncrementalJob):
    """Maintain the clean table for one kind. Late rows can change previously imputed values.

    Each stored row keeps its original values in ``own`` alongside the imputed ones. Two index
    tables track which blocks hold a race's rows, and which hold an entrant's rows or fill values.
    Each batch reruns imputation for the races it adds to and, within an entrant's season, only for
    the blocks between the adjacent donors (rows that supply a fill value). Only new or changed
    rows are written.
    """

    CAREERS = TableSpec(
        "careers",
        "season string, entrant string, stretch bigint, gives array<string>",
        key=(*FILL_GROUP, "stretch", "gives"),
        looked_up_by=FILL_GROUP,
    )
    RACES = TableSpec(
        "races",
        "season string, event string, stretch bigint",
        (*RACE_KEY, "stretch"),
        RACE_KEY,
    )

    def __init__(self, aliases: DataFrame, kind: str, folder: str):
        super().__init__(aliases.sparkSession, folder)
        self._aliases, self._kind = aliases, kind
        self._repaired = list(get_repairable_fields(kind))
        fields_ddl = ", ".join(f"{name} string" for name in (*RACE_KEY, *FIELDS[kind]))
        originals_ddl = ", ".join(f"{field}: string" for field in self._repaired)
        schema = f"src_order bigint, stretch bigint, {fields_ddl}, own struct<{originals_ddl}>"
        self._table = TableSpec(
            "clean", schema, key=("src_order",), looked_up_by=("stretch",)
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        raw_df = union_by_kind({self._kind: batch_df})
        reconciled_df = reconcile_scraped(
            raw_df, self._aliases, FIELDS[self._kind]
        ).drop("kind")
        block_id = F.expr(f"src_order div {ROWS_PER_BLOCK}")
        return reconciled_df.withColumns(
            {"own": F.struct(*self._repaired), "stretch": block_id}
        )

    def changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        new_df = filter_valid_rows(batch_df)
        df = stack(
            [new_df.withColumn("open", F.lit(self._repaired)), self._neighbours(new_df)]
        )
        merged_cols = {
            field: F.expr(
                f"if(array_contains(open, '{field}'), {field}, stored.{field})"
            )
            for field in self._repaired
        }
        updates_df = impute_missing(df, self._kind).withColumns(merged_cols)
        updates_df = updates_df.filter(
            ~F.struct(*self._repaired).eqNullSafe(F.col("stored"))
        )
        changes = {self._table: updates_df, self.CAREERS: _index_entrant_blocks(new_df)}
        if self._kind == QUALI:
            changes[self.RACES] = (
                new_df.select(*RACE_KEY, "stretch").dropna().distinct()
            )
        return changes

    def result(self) -> DataFrame:
        return to_clean_table(self.store.read(self._table), self._kind)

    def _neighbours(self, new_df: DataFrame) -> DataFrame:
        """Return the stored rows that affect or depend on new rows, with pre-imputation values.

        ``stored`` holds their imputed values, and ``open`` lists the fields this batch may update.
        """
        entrant_index_df = self.store.lookup(
            self.CAREERS, new_df.select(*FILL_GROUP).dropna()
        )
        block_dfs = [
            _find_affected_blocks(entrant_index_df, _index_entrant_blocks(new_df))
        ]
        if self._kind == QUALI:
            race_index_df = self.store.lookup(
                self.RACES, new_df.select(*RACE_KEY).dropna()
            )
            block_dfs.append(race_index_df.withColumn("open", F.lit(["pos"])))
        matched_df = stack(map(self._rows_of, map(materialize, block_dfs)))
        deduped_df = matched_df.groupBy(*matched_df.drop("open").columns).agg(
            F.expr("flatten(collect_list(open)) AS open")
        )
        originals = {field: F.col(f"own.{field}") for field in self._repaired}
        return materialize(
            deduped_df.withColumns({"stored": F.struct(*self._repaired), **originals})
        )

    def _rows_of(self, blocks_df: DataFrame) -> DataFrame:
        keys_df = blocks_df.drop("open")
        return self.store.lookup(self._table, keys_df).join(blocks_df, keys_df.columns)


def _index_entrant_blocks(df: DataFrame) -> DataFrame:
    """Index the blocks holding each entrant's rows, with the non-null fill fields in ``gives``."""
    populated = F.array_compact(
        F.array(*(F.when(F.isnotnull(name), name) for name in FILLED_FIELDS))
    )
    return (
        df.select(*FILL_GROUP, "stretch", populated.alias("gives")).dropna().distinct()
    )


def _find_affected_blocks(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the blocks needed to rerun imputation, with their updatable fields in ``open``.

    A new value is forward-filled up to the next stored donor, and backfilled if no donor precedes
    it. A new row may be filled from the closest preceding stored donor, or from the first donor.
    """

    def block_id_if(condition: str, alias: str) -> Column:
        return F.expr(f"max(if({condition}, stretch, NULL)) AS {alias}")

    agg_exprs = [block_id_if("fresh", "arrival")]
    window = Window.partitionBy(*FILL_GROUP)
    preceding = window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy(F.desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    updatable_fields, is_donor = [], F.lit(False)
    for field in FILLED_FIELDS:
        new_col, old_col = f"new_{field}", f"old_{field}"
        agg_exprs.append(
            block_id_if(f"fresh AND array_contains(gives, '{field}')", new_col)
        )
        agg_exprs.append(
            block_id_if(f"NOT fresh AND array_contains(gives, '{field}')", old_col)
        )
        last_new = F.max(new_col).over(preceding)
        last_old = F.max(old_col).over(preceding)
        first_new = F.min(new_col).over(window)
        first_old = F.min(old_col).over(window)
        needs_ffill = last_new == F.greatest(last_new, last_old)
        needs_bfill = last_old.isNull() & (first_new == F.least(first_new, first_old))
        updatable_fields.append(
            F.when(F.isnotnull("arrival") | needs_ffill | needs_bfill, field)
        )
        next_arrival = F.min("arrival").over(following)
        is_nearest = next_arrival == F.least(
            next_arrival, F.min(old_col).over(following)
        )
        is_donor |= F.isnotnull(old_col) & (is_nearest | last_old.isNull())
    index_df = stored_df.withColumn("fresh", F.lit(False)).union(
        new_df.withColumn("fresh", F.lit(True))
    )
    return (
        index_df.groupBy(*FILL_GROUP, "stretch")
        .agg(*agg_exprs)
        .withColumns(
            {"open": F.array_compact(F.array(*updatable_fields)), "lends": is_donor}
        )
        .filter("size(open) > 0 OR lends")
        .select(*FILL_GROUP, "stretch", "open")
    )
