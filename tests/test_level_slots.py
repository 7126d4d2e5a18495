"""Tests for level lookups across many categorical columns. All rows are synthetic."""

import re

from claimcast.risk.levels import DROPPED_LEVEL, UNKNOWN_LEVEL, LevelEncoder, fit_levels
from claimcast.sources.workspace import materialize
from tests.support import settings

MAX_JIT_METHOD_BYTES = 8_000


def test_codegen_for_many_lookups_stays_below_jit_method_size_limit(spark, capsys):
    columns = [f"c{n}" for n in range(25)]
    exprs = (
        f"string(pmod(id + {n}, 2) + id DIV 2 * 7) AS c{n}" for n in range(len(columns))
    )
    df = materialize(spark.range(3).selectExpr("id", *exprs))
    encoder = LevelEncoder(
        columns, materialize(fit_levels(df.filter("id < 2"), columns, 0))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        encoded_df = encoder.with_slots(df)
        encoded_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
    assert [row.level_slots for row in sorted(encoded_df.collect())] == [
        [n if n % 2 else DROPPED_LEVEL for n in range(25)],
        [DROPPED_LEVEL if n % 2 else n for n in range(25)],
        [UNKNOWN_LEVEL] * 25,
    ]
