"""Generated tables do not depend on partitioning and never edit keys."""

from pyspark.sql import functions as F

from daybook.operators.synth import evolve_snapshot, synthesize_table
from daybook.spec import ColumnSpec, EntitySpec

SPEC = EntitySpec("staff", (
    ColumnSpec("staff_id", "staff_id", primary_key=True),
    ColumnSpec("name", "name"),
    ColumnSpec("team", "team"),
    ColumnSpec("pay", "pay", "float", "bigint"),
    ColumnSpec("start", "start", "date", "date"),
))


def test_same_rows_on_one_and_many_partitions(spark):
    teams = spark.createDataFrame([("Red",), ("Blue",), ("Green",)], "team string")
    a = synthesize_table(spark, SPEC, 500, seed=7, categories={"team": teams})
    b = synthesize_table(spark, SPEC, 500, seed=7, categories={"team": teams.repartition(3)}).repartition(8)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("staff_id").distinct().count() == 500
    assert {r[0] for r in a.select("team").distinct().collect()} <= {"Red", "Blue", "Green"}


def test_evolve_keeps_keys_and_is_repeatable(spark):
    base = synthesize_table(spark, SPEC, 2000, seed=3)
    one = evolve_snapshot(base, SPEC, generation=1, seed=3, delete_rate=0.1, edit_rate=0.1, insert_rate=0.05)
    two = evolve_snapshot(base.repartition(5), SPEC, generation=1, seed=3, delete_rate=0.1, edit_rate=0.1,
                          insert_rate=0.05)
    assert sorted(one.collect()) == sorted(two.collect())
    old = base.alias("o").join(one.alias("n"), "staff_id")
    changed = old.where(~(F.col("o.name").eqNullSafe(F.col("n.name")) & F.col("o.team").eqNullSafe(F.col("n.team"))
                          & F.col("o.pay").eqNullSafe(F.col("n.pay"))
                          & F.col("o.start").eqNullSafe(F.col("n.start")))).count()
    kept = old.count()
    assert 100 < 2000 - kept < 300          # about a tenth deleted
    assert 100 < changed < 300              # about a tenth edited
    assert one.count() == kept + 100        # five percent inserted
    assert one.select("staff_id").distinct().count() == one.count()


def test_evolved_rows_take_their_categories_from_the_list(spark):
    teams = spark.createDataFrame([("red",), ("blue",)], "name string")
    table = synthesize_table(spark, SPEC, 400, seed=7, categories={"team": teams})
    evolved = evolve_snapshot(table, SPEC, generation=1, seed=7, edit_rate=0.5, categories={"team": teams})
    assert {r["team"] for r in evolved.select("team").distinct().collect()} == {"red", "blue"}
