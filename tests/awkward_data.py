"""Small synthetic test tables with a high density of edge cases.

The data is skewed: one vehicle, one run and one duplicate group each make up about a third of their
table. Timestamps fall on and around the 91-day boundary and in a daylight-saving gap. Values include
nulls, blanks, infinities and malformed strings.
"""

import datetime
import json
import math
import random

from pyspark.sql.types import DoubleType, StringType, TimestampNTZType

from claimcast.sources.schemas import (
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    CLAIM_FACT_COLUMNS,
    TABLES,
)
from tests.support import day

LARGE_ID_BASE = 5_000_000_000
HOT_KEY_ID = LARGE_ID_BASE + 7

EDGE_CASE_TEXTS = [
    "a",
    "a",
    "b",
    "b",
    "A",
    "a ",
    "",
    " ",
    "é",
    "é",
    "𝒳",
    "￮",
    "it's",
    'x,"y"\n/=%',
]
CATEGORY_TEXTS = {
    "season": [
        "spring",
        "SUMMER",
        "Monsoon",
        "autumn",
        "winter",
        "winter ",
        "rainy",
        "",
    ],
    "repeat_claim_flag": ["Y", "y", " Yes", "1", "TRUE ", "N", "0", "?", "", "y\t"],
    "action": ["call", "no_answer", " No_Answer ", "no_answer\t", ""],
}
EDGE_CASE_NUMBERS = [0.0, -99.0, 999999.0, math.nan, math.inf, -math.inf]
NUMBER_CELLS = [
    " 12 ",
    "+.5",
    "7.",
    "1e3",
    "",
    "  ",
    "1,250.00",
    "1.0d",
    "0x10",
    "inf",
    "NaN",
]
NUMBER_CELLS += ["1e999", "12\n", "\t12", "١٢", "1_000", ".", "-"]
DATE_CELLS = [
    " 2021-03-04 ",
    "2021-03-04T05:06:07",
    "",
    " ",
    "2023-02-30",
    "31/12/2022",
    "44927",
]
DATE_CELLS += [
    "2021-03-04 24:00:00",
    "2021-3-4",
    "2021-03-04 05:06",
    "2021-03-04\n",
    "0000-01-01",
]
SCORE_CELLS = [
    "0.3",
    "0.30",
    "0.5",
    "5e-1",
    "0.7",
    "0.7001",
    "0.2999",
    "0.9",
    "0.9",
    "1.5",
    "-0.0",
]


class _RowGenerator(random.Random):
    def time(self):
        if self.random() < 0.05:
            return datetime.datetime(2021, 3, 14, 2, 30)
        days = 91 * self.randrange(7) + self.choice([0, 0, 0, 1, 30, 90])
        return day(days, microseconds=self.choice([0, 0, 0, 1, -1, 3_600_000_000]))

    def number(self):
        return (
            self.choice(EDGE_CASE_NUMBERS)
            if self.random() < 0.15
            else self.randrange(-8, 400) / 4
        )

    def vehicle(self):
        return self.choices(
            [HOT_KEY_ID, LARGE_ID_BASE + self.randrange(45), None], [35, 58, 7]
        )[0]

    def row(self, table, **overrides):
        row = {}
        for field in TABLES[table]:
            if self.random() < 0.08:
                row[field.name] = None
            elif field.dataType == StringType():
                row[field.name] = self.choice(
                    CATEGORY_TEXTS.get(field.name, EDGE_CASE_TEXTS)
                )
            elif field.dataType == DoubleType():
                row[field.name] = self.number()
            elif field.dataType == TimestampNTZType():
                row[field.name] = self.time()
        return {**row, **overrides}

    def with_copies(self, rows, hot_row):
        rows = rows + self.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def cell(self, value, edge_cases):
        if self.random() < 0.25:
            return self.choice(edge_cases)
        return None if value is None else str(value)[:19]

    def run(self):
        return 1 if self.random() < 0.35 else self.randrange(1, 9)


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = _RowGenerator(seed)
    keys = sorted(set(EDGE_CASE_TEXTS) - {"A"})
    return {
        "claims": _generate_claims(rng),
        "claim_sheet": _generate_claim_sheet(rng),
        "claim_feed": _generate_claim_feed(rng),
        "vehicles": [
            rng.row("vehicles", vehicle_id=LARGE_ID_BASE + i) for i in range(40)
        ],
        "components": [
            rng.row("components", component_id=key) for key in [*keys, "idle"]
        ],
        "dealers": [rng.row("dealers", dealer_id=key) for key in [*keys, "idle"]],
        "model_runs": _runs(),
        "past_scores": _scores(rng),
        "past_importances": _generate_importances(rng),
        "past_forecasts": _generate_forecasts(rng),
        "outreach_contacts": _generate_contacts(rng),
    }


def _generate_claims(rng):
    constant_values = {
        "battery_capacity_kwh": 7.25,
        "avg_daily_km": math.nan,
        "motor_type": None,
    }
    rows = [
        rng.row(
            "claims",
            claim_id=LARGE_ID_BASE + i,
            vehicle_id=rng.vehicle(),
            **constant_values,
        )
        for i in range(240)
    ]
    hot_row = {
        **rows[0],
        "claim_id": -1,
        "vehicle_id": HOT_KEY_ID,
        "claim_date": day(182),
    }
    return rng.with_copies(rows, hot_row)


def _generate_claim_sheet(rng):
    rows = [{}, {}]
    for _ in range(150):
        claim_id = rng.choice([None, *range(LARGE_ID_BASE, LARGE_ID_BASE + 120)])
        row = rng.row("claims", claim_id=claim_id, vehicle_id=rng.vehicle())
        row.update({name: rng.cell(row[name], DATE_CELLS) for name in DATE_COLUMNS})
        row.update(
            {name: rng.cell(row[name], NUMBER_CELLS) for name in MEASURE_COLUMNS}
        )
        rows.append({**row, "city": rng.choice([row["city"], "only in the sheet"])})
    hot_row = {
        **rows[2],
        "claim_id": LARGE_ID_BASE,
        "vehicle_id": HOT_KEY_ID,
        "claim_date": "2021-07-02",
    }
    return rng.with_copies(rows, hot_row)


def _generate_claim_feed(rng):
    rows = []
    for i in range(150):
        change_kind = rng.choice(["file", "amend", "amend", "withdraw", "Withdraw"])
        row = rng.row("claim_feed", vehicle_id=rng.vehicle(), change_kind=change_kind)
        if change_kind == "withdraw" and i % 4:
            row.update(dict.fromkeys(CLAIM_FACT_COLUMNS))
        claim_id = LARGE_ID_BASE + (200 if i % 3 == 0 else rng.randrange(190, 270))
        rows.append(
            {**row, "change_id": i, "claim_id": claim_id, "received_at": rng.time()}
        )
    return rng.with_copies(rows, rows[5])


def _runs():
    backtest = {
        "stationarity": {"adf_stat": -2, "adf_pvalue": math.nan},
        "backtest": {"mae": 1e-3},
    }
    documents = [
        {
            "claim_prediction": {
                "auc_roc": 0.7,
                "f1": 1,
                "confusion_matrix": [[5, 1], [2, 3]],
            },
            "cost_forecasting": {
                "mape": 12.5,
                "by_variant": {"a": backtest, "a.b é": 3, "": {}},
            },
        },
        {
            "claim_prediction": {
                "auc": math.nan,
                "auc_roc": 0.7,
                "confusion_matrix": [[4]],
            }
        },
        {
            "claim_prediction": {
                "auc": 0.6,
                "accuracy": 0.5,
                "recall": "0.4",
                "f1": True,
            }
        },
        {
            "claim_prediction": {
                "accuracy": None,
                "confusion_matrix": [[0, 0], [0, 0]],
                "AUC": 1,
            }
        },
        {
            "claim_prediction": {"confusion_matrix": [[1, 2], [3, "4"]]},
            "cost_forecasting": [1],
        },
        {
            "claim_prediction": {
                "confusion_matrix": [[1, 2, 0], [3, 4]],
                "precision": [0.5],
            }
        },
        {
            "claim_prediction": 7,
            "cost_forecasting": {"rmse": 3, "by_variant": [backtest]},
        },
    ]
    payloads = [json.dumps(document, indent=2) for document in documents]
    payloads += [
        None,
        "",
        "[]",
        "{}",
        "12",
        payloads[0][:40],
        payloads[0] + " and more",
    ]
    scopes = {1: "fleet", 2: "fleet", 3: "Fleet"}
    return [
        {
            "run_id": run_id,
            "run_scope": scopes.get(run_id, "depot"),
            "metrics_json": payload,
        }
        for run_id, payload in zip([*range(1, 7), 30, 7, *range(9, 20)], payloads)
    ]


def _scores(rng):
    rows = [
        rng.row(
            "past_scores",
            run_id=rng.run(),
            vehicle_id=rng.vehicle(),
            risk_score=rng.cell(rng.choice([*SCORE_CELLS, rng.random()]), NUMBER_CELLS),
        )
        for _ in range(260)
    ]
    rows.append({"run_id": 9, "risk_score": "junk"})
    hot_row = {
        "run_id": 1,
        "vehicle_id": HOT_KEY_ID,
        "scored_at": day(91),
        "risk_score": "0.8",
    }
    return rng.with_copies(rows, hot_row)


def _generate_importances(rng):
    rows = [rng.row("past_importances", run_id=rng.run()) for _ in range(90)]
    rows += [
        {"run_id": 9, "feature": "a", "importance": 0.0},
        {"run_id": 9},
        {"run_id": 10},
    ]
    return rng.with_copies(rows, rows[0])


def _generate_forecasts(rng):
    rows = []
    for _ in range(400):
        month = datetime.date(rng.choice([2021, 2022]), rng.randrange(1, 13), 1)
        row = rng.row("past_forecasts", run_id=rng.run())
        row["forecast_date"] = rng.cell(month, DATE_CELLS)
        rows.append({**row, "forecasted_cost": rng.cell(rng.number(), NUMBER_CELLS)})
    error_500_percent = {
        "model_variant": "a",
        "forecasted_cost": "60",
        "booked_cost": 10.0,
    }
    rows.append({"run_id": 9, **error_500_percent})
    zero_sum_group = {"run_id": 10, "forecast_date": "2021-01-01"}
    for variant, cost in (("a", "0.1"), ("b", "0.2"), ("c", "-0.3")):
        rows.append(
            {**zero_sum_group, "model_variant": variant, "forecasted_cost": cost}
        )
    return rng.with_copies(rows, rows[0])


def _generate_contacts(rng):
    rows = [
        rng.row(
            "outreach_contacts",
            contact_id=i,
            run_id=rng.run(),
            vehicle_id=rng.vehicle(),
        )
        for i in range(3000)
    ]
    return rng.with_copies(rows, rows[0])
