"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at
from wattahead.domain import (
    FEATURES,
    MODEL_NAMES,
    NETWORK_INPUTS,
    REGIONS,
    WEATHER_SIGNALS,
)

NAN, INF = math.nan, math.inf
MAX_ID = 2**63 - 1

# Market ID -> (start hour, number of hours). Market 1 spans a year boundary, market 4 is missing
# its anchor region, and market 5 is missing weather data for one region.
MARKETS = {1: (1100, 260), 2: (-30, 40), 3: (0, 3), 4: (0, 12), 5: (0, 12), 6: (0, 6)}

_HOURLY_ROW_SPECS = ((0, "Actual"), (0, "Actual"), (35, "Actual"), (0, "Forecast"))

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_NUMBER = pa.float64()
_NODE = pa.struct({"feature": pa.int32(), "threshold": _NUMBER, "leaf": _NUMBER})
_LAYER = pa.struct(
    {
        "kind": _TEXT,
        "weights": pa.list_(pa.list_(_NUMBER)),
        "bias": pa.list_(_NUMBER),
        "slope": _NUMBER,
    }
)
_COLUMNS = {
    "datasets": dict(
        dataset_id=_ID,
        market_id=_ID,
        feed=_TEXT,
        region=_TEXT,
        title=_TEXT,
        description=_TEXT,
        list_price=pa.int32(),
        signals=pa.list_(pa.struct({"signal_name": _TEXT, "value_type": _TEXT})),
    ),
    "market_readings": dict(
        dataset_id=_ID,
        ts=_TIME,
        period_type=_TEXT,
        price=_NUMBER,
        scheduled_generation=_NUMBER,
        received_at=_TIME,
    ),
    "weather_readings": dict(
        dataset_id=_ID,
        ts=_TIME,
        **dict.fromkeys(WEATHER_SIGNALS, _NUMBER),
        description=_TEXT,
        received_at=_TIME,
    ),
    "api_responses": dict(
        response_id=_ID,
        dataset_id=_ID,
        period_filter=_TEXT,
        start_time=_TIME,
        end_time=_TIME,
        fetched_at=_TIME,
        http_status=pa.int32(),
        timestamps=pa.list_(_TIME),
        properties=pa.list_(pa.struct({"signal_name": _TEXT, "vals": pa.list_(_TEXT)})),
    ),
    "csv_files": dict(
        file_id=_ID, market_id=_ID, file_name=_TEXT, received_at=_TIME, body=_TEXT
    ),
    "snapshot_files": dict(
        snapshot_id=_ID, market_id=_ID, kind=_TEXT, saved_at=_TIME, body=_TEXT
    ),
    "upload_requests": dict(
        upload_id=_ID,
        dataset_id=_ID,
        title=_TEXT,
        description=_TEXT,
        list_price=pa.int32(),
        column_names=pa.list_(_TEXT),
        submitted_at=_TIME,
    ),
    "upload_rows": dict(
        upload_id=_ID, row_no=pa.int32(), t=_TIME, cells=pa.list_(_NUMBER)
    ),
    "forecast_log": dict(
        run_id=_ID,
        market_id=_ID,
        run_at=_TIME,
        model_name=_TEXT,
        region=_TEXT,
        origin_ts=_TIME,
        horizon=pa.int32(),
        prediction=_NUMBER,
    ),
    "saved_models": dict(
        model_id=_ID,
        market_id=_ID,
        model_name=_TEXT,
        region=_TEXT,
        horizon=pa.int32(),
        saved_at=_TIME,
        feature_names=pa.list_(_TEXT),
        intercept=_NUMBER,
        coefficients=pa.list_(_NUMBER),
        trees=pa.list_(pa.list_(_NODE)),
        layers=pa.list_(_LAYER),
    ),
    "public_holidays": dict(
        country=_TEXT, state_code=_TEXT, holiday_date=pa.date32(), title=_TEXT
    ),
    "orders": dict(o_orderkey=_ID, o_orderdate=_TIME),
}


def write(directory: Path, **tables: list[tuple]) -> str:
    """Write every table to a directory as Parquet. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def generate_table_rows() -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        "datasets": _datasets(),
        **_readings(rng),
        "api_responses": _responses(),
        "csv_files": _csv_files(),
        "snapshot_files": _snapshots(),
        **_uploads(),
        "forecast_log": _forecast_log(rng),
        "saved_models": _saved_models(rng),
        "public_holidays": [
            ("AU", None, date(2020, 1, 1), "New year"),
            ("AU", None, date(2020, 1, 1), "New year again"),
            ("AU", "SA", date(2019, 12, 31), None),
            ("AU", "sa", date(2019, 12, 30), "Lower case"),
            ("NZ", "NSW", date(2020, 1, 2), "Another country"),
        ],
        "orders": [
            (1, datetime(2020, 2, 29, 5)),
            (2, datetime(2019, 12, 31, 23, 59)),
            (3, datetime(2019, 11, 10, 2, 30)),
            (4, None),
        ],
    }


def _dataset_id(market_id: int, region: str, weather: bool = False) -> int:
    return 100 * market_id + 10 * weather + REGIONS.index(region)


def _datasets() -> list[tuple]:
    feeds = [
        (
            _dataset_id(market_id, region, is_weather),
            market_id,
            feed,
            region,
            "Feed",
            None,
            0,
            None,
        )
        for market_id in MARKETS
        for region in REGIONS
        for is_weather, feed in enumerate(("electricity", "weather"))
        if (market_id, region) != (4, "NSW")
        and (market_id, region, is_weather) != (5, "QLD", 1)
    ]
    signals = [
        ("a", "String"),
        ("a", "Numeric"),
        ("b", None),
        (None, "Numeric"),
        None,
        ("é", "X"),
    ]
    return feeds + [
        (150, 1, "electricity", "VIC", "Moved", None, 0, [("price", "Numeric")]),
        (151, 1, "electricity", "TAS", "Fifth region", None, 0, []),
        (152, None, "electricity", "SA", "No market", None, 0, None),
        (153, 1, "electricity", None, "No region", None, 0, None),
        (900, None, "published", None, "Uploads", None, 5, signals),
        (MAX_ID, None, "published", None, "No signals", None, None, None),
    ]


def _readings(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, NAN, INF])
            if rng.random() < 0.04
            else round(float(value), 2)
        )

    def add_delay(ts: datetime) -> datetime:
        return ts + timedelta(
            hours=float(rng.choice([0.1, 1, 200], p=[0.9, 0.05, 0.05]))
        )

    market_rows, weather_rows = [], []
    for market_id, (start_hour, n_hours) in MARKETS.items():
        is_clean = n_hours < 10
        to_reading = (lambda x: round(float(x), 2)) if is_clean else maybe_corrupt
        for region_idx, region in enumerate(REGIONS):
            temperatures = rng.normal(22, 5, n_hours + 3)
            for i in range(n_hours):
                if not is_clean and (
                    rng.random() < 0.03 or 50 + 9 * region_idx < i < 56 + 9 * region_idx
                ):
                    continue
                base_price = (
                    40 * region_idx
                    + 15 * math.sin(i * math.pi / 12)
                    + 3 * temperatures[i]
                    - 30
                )
                base_price = {20: 900, 21: 900, 22: 310 * region_idx, 30: 0}.get(
                    i, base_price
                )
                dataset_ids = [_dataset_id(market_id, region)]
                if (market_id, region) == (1, "VIC") and i < 40:
                    dataset_ids += [150, 151, 152, 153, 777]
                for dataset_id in dataset_ids:
                    for minutes, period_type in _HOURLY_ROW_SPECS:
                        if not is_clean and rng.random() < 0.03:
                            period_type = rng.choice([None, "actual", "Forecast "])
                        ts = at(start_hour + i + minutes / 60)
                        price = base_price + (i not in (20, 21, 30)) * rng.normal(0, 2)
                        generation = to_reading(rng.normal(5000, 300))
                        market_rows.append(
                            (
                                dataset_id,
                                ts,
                                period_type,
                                to_reading(price),
                                generation,
                                add_delay(ts),
                            )
                        )
                if (market_id, region) != (1, "NSW") or i < n_hours - 5:
                    ts = at(start_hour + i + 1 / 6)
                    signals = map(
                        to_reading,
                        (temperatures[i + 3], 0, *rng.normal([20, 180, 50, 1010], 6)),
                    )
                    dataset_id = _dataset_id(market_id, region, weather=True)
                    weather_rows.append(
                        (dataset_id, ts, *signals, "Cloudy", add_delay(ts))
                    )
    return {
        "market_readings": market_rows + market_rows[::17],
        "weather_readings": weather_rows + weather_rows[::13],
    }


def _responses() -> list[tuple]:
    def make_response(
        response_id,
        timestamps,
        properties,
        fetched=0,
        status=200,
        period=None,
        dataset=110,
    ):
        if properties is not None and timestamps is not None:
            properties = [("temperature", ["99"] * len(timestamps)), *properties]
        return (
            response_id,
            dataset,
            period,
            at(0),
            at(48),
            at(fetched),
            status,
            timestamps,
            properties,
        )

    raw_values = [
        " 1e2 ",
        "+7.",
        ".5",
        "1d",
        "NaN",
        "٣",
        "1e999",
        "",
        None,
        "4\n",
        "0x10",
        "-0",
    ]
    hours = [at(i) for i in range(len(raw_values))]
    return [
        make_response(
            1,
            hours,
            [
                ("temperature", raw_values),
                ("description", raw_values),
                (None, raw_values),
            ],
        ),
        make_response(
            2, [at(0), at(0), None, at(1)], [("temperature", list("123x"))], fetched=5
        ),
        make_response(
            3,
            [at(0)],
            [("rainProb", ["4"]), ("rainProb", ["6"]), ("x", ["1"])],
            fetched=5,
        ),
        make_response(4, [at(0), at(1100.5)], [("rainProb", ["8", "9"])], fetched=5),
        make_response(
            5, [at(0)], [("temperature", ["5"])], period="Forecast", dataset=777
        ),
        make_response(6, [at(0)], [("temperature", ["6"])], fetched=9, status=500),
        make_response(7, None, []),
        make_response(8, [at(0)], None),
        make_response(9, [at(0), at(1)], [("temperature", ["7"])], fetched=9),
        make_response(10, [at(0)], [("temperature", None)], fetched=9),
        make_response(11, [at(0)], [None], fetched=9),
        make_response(12, [], []),
        make_response(13, [at(i / 1000) for i in range(10_000)], []),
        make_response(14, [None] * 10_000, []),
        (15, 900, None, at(0), at(1), at(2), 200, [at(0)], []),
        make_response(16, [at(0)], [("a", ["1"])], dataset=900),
    ]


def _csv_files() -> list[tuple]:
    electricity_lines = [
        "﻿9/11/2019 10:00,1,2",
        "9/11/2019 11:00,1.5,2",
        "9/11/2019 11:00,1.5,2",
        " 09/11/2019 1:05:07 , +7. ,1d",
        "2019-11-10 02:30:00,.5,NaN",
        "10/25/2019 11:00,1,2",
        "31/11/2019 11:00,1,2",
        "9/11/2019 11:00,1",
        "9/11/2019 11:00,1,2,3",
        "",
        'Time,"price",scheduledGeneration',
    ]
    weather_csv = "11/11/2019 0:20,1,2,3,4,5,6\n12/11/2019 0:20,1,,x,4,5,6"
    files = [
        ("electricity-SA.csv", "\r\n".join(electricity_lines) + "\r\n"),
        ("electricity-TAS.csv", "\n9/11/2019 11:00,3,4\r"),
        ("weather-NSW.csv", "header\n" + weather_csv),
        ("weather-NSW.csv", ""),
        ("weather-nsw.csv", "header\n" + weather_csv),
        ("weather-NSW.csv\n", "header\n" + weather_csv),
        ("../nötes *.txt", "Some text"),
        ("", "Some text"),
    ]
    return [(i, 1, name, at(i), body) for i, (name, body) in enumerate(files)]


def _snapshots() -> list[tuple]:
    files = [
        (
            1,
            "targets",
            ",a,b,a\r\n2019-11-10 02:00:00,1,2,3\r\n2019-11-09 01:00:00, 4 ,x,6\r\n",
        ),
        (
            1,
            "targets",
            "t,c, a,b\n2019-11-10 02:00:00,7,8,\n2019-11-10 03:00:00,1\n9/11/2019 1:00,1,2,3",
        ),
        (1, "targets", ",only_in_a_header"),
        (1, "features", ",a\n2019-02-30 00:00:00,1\n" + "2019-11-10 02:00:01,1\n" * 2),
        (1, "features", ",wind_S_A\n2019-11-10 02:00:00,5"),
        (2, "targets", ""),
        (2, "targets", "t\n2019-11-10 02:00:00"),
    ]
    return [
        (i, market_id, kind, at(i), body)
        for i, (market_id, kind, body) in enumerate(files)
    ]


def _uploads() -> dict[str, list[tuple]]:
    valid_rows = [
        (at(2), [1.5, None]),
        (at(1 + 1 / 7200), [NAN, 1e-7]),
        (at(2), [-INF, 0.1 + 0.2]),
    ]
    uploads = [
        (None, "New", 0, ["b", 'say "é"\\.{}'], valid_rows),
        (None, "New", 3, ["t", "T"], valid_rows),
        (None, "No rows", 3, ["a"], []),
        (None, "No columns", 3, [], [(at(0), [])]),
        (None, None, 0, ["a", "b"], valid_rows),
        (None, "No price", None, ["a", "b"], valid_rows),
        (None, "Negative price", -1, ["a", "b"], valid_rows),
        (None, "Repeated name", 0, ["a", "a"], valid_rows),
        (None, "Null name", 0, ["a", None], valid_rows),
        (None, "Null time", 0, ["a", "b"], [*valid_rows, (None, [1, 2])]),
        (900, None, None, ["b", "a"], valid_rows),
        (900, None, -1, ["é", "a"], valid_rows),
        (900, None, None, ["a", "b"], [*valid_rows, (at(3), [1])]),
        (900, None, None, ["A", "a ", "é", None, "a", "a"], []),
        (901, None, None, ["a", "b"], valid_rows),
        (MAX_ID, None, None, ["a", "b"], valid_rows),
    ]
    requests = [(i, u[0], u[1], None, u[2], u[3], at(i)) for i, u in enumerate(uploads)]
    rows = [
        (i, n, *row)
        for i, upload in enumerate(uploads)
        for n, row in enumerate(upload[4])
    ]
    return {
        "upload_requests": requests,
        "upload_rows": rows + rows[::3] + [(99, 0, at(0), [1])],
    }


def _forecast_log(rng: np.random.Generator) -> list[tuple]:
    origins = [
        (1, 1110),
        (1, 1110),
        (1, 1125),
        (1, 1140.5),
        (1, 1200),
        (1, 1350),
        (2, -25),
        (9, 0),
    ]
    rows = []
    for run_id, (market_id, origin) in zip(
        rng.permutation(len(origins)).tolist(), origins
    ):
        run_at = at(origin + 2.5) + timedelta(microseconds=123)
        for horizon in (1, 2, 3, 5, 10, 11, 20, 24):
            tied_prediction = rng.normal(110, 20)
            for model in (*MODEL_NAMES, "Linear", "", ' a,"b"\n/c '):
                for region in ("NSW", "SA", "sa") if model == "linear" else ("SA",):
                    prediction = {
                        "gru": NAN,
                        "conv": tied_prediction,
                        "dense": tied_prediction,
                    }.get(
                        model,
                        rng.choice([None, INF, 400, -5, *rng.normal(110, 30, 20)]),
                    )
                    forecast = model, region, at(origin), horizon, prediction
                    rows.append((run_id, market_id, run_at, *forecast))
    return rows + rows[::7]


def _saved_models(rng: np.random.Generator) -> list[tuple]:
    def layer(kind, units, fan_in, slope=0.1):
        weights = rng.normal(0, 0.05, (units, fan_in)).tolist()
        return kind, weights, rng.normal(0, 1, units).tolist(), slope

    def leaf(value):
        return None, None, value

    pool = ("pool", None, None, None)
    inputs = ["hour", "is_quarter_end", "temperature_sa"]
    stump = [(0, 11.5, None), leaf(1), leaf(2)]
    last_level = [None, None, leaf(1), leaf(2)]
    conv = [
        layer("conv", 3, 5),
        pool,
        layer("conv", 2, 9),
        pool,
        pool,
        layer("dense", 1, 8, 1),
    ]
    gru = [layer("gru", 6, 3, 0.2), layer("dense", 1, 2, 0.5)]
    models = [
        ("linear", inputs, dict(intercept=1, coefficients=[2, 3, 4])),
        (
            "linear",
            list(FEATURES),
            dict(intercept=1, coefficients=rng.normal(0, 1, 83).tolist()),
        ),
        ("linear", inputs, dict(intercept=NAN, coefficients=[2, 3, 4])),
        ("linear", inputs, dict(intercept=1, coefficients=[2, None, 4])),
        ("linear", inputs, dict(intercept=1, coefficients=[2, 3])),
        ("linear", inputs, dict(intercept=1)),
        ("linear", ["hour", "price_sa"], dict(intercept=1, coefficients=[2, 3])),
        ("linear", ["hour", None], dict(intercept=1, coefficients=[2, 3])),
        ("Linear", inputs, dict(intercept=1, coefficients=[2, 3, 4])),
        ("forest", inputs, dict(trees=[[leaf(v)] for v in (10, 20, 30, 40, 50)])),
        (
            "forest",
            inputs,
            dict(trees=[stump, [(2, 22.001, 9), leaf(5), (1, 0, 9), *last_level]]),
        ),
        ("forest", inputs, dict(trees=[stump, [(0, 5, None), leaf(3)]])),
        ("forest", inputs, dict(trees=[[(0, 20, None), leaf(3), leaf(NAN)]])),
        ("forest", inputs, dict(trees=[[(0, 20, None), leaf(3), None]])),
        (
            "forest",
            inputs,
            dict(trees=[[(0, 20, None), leaf(3), (3, 1, 1), *last_level]]),
        ),
        (
            "forest",
            inputs,
            dict(trees=[[(0, 20, None), leaf(3), (-1, 1, 1), *last_level]]),
        ),
        ("forest", inputs, dict(trees=[[(0, INF, None), leaf(3), leaf(4)]])),
        ("forest", inputs, dict(trees=[stump, None])),
        ("forest", inputs, dict(trees=[[]])),
        ("forest", inputs, dict(trees=[])),
        (
            "dense",
            inputs,
            dict(layers=[layer("dense", 4, 3, 0), layer("dense", 1, 4, 2)]),
        ),
        ("conv", list(NETWORK_INPUTS), dict(layers=conv)),
        ("conv_single", inputs, dict(layers=[layer("conv", 1, 5), pool])),
        (
            "conv",
            inputs,
            dict(layers=[("conv", [[1, 2], [3]], [0, 1], 1), layer("dense", 1, 6)]),
        ),
        ("conv", inputs, dict(layers=conv)),
        ("conv", inputs, dict(layers=[layer("conv", 2, 2), layer("conv", 1, 3), pool])),
        ("dense", inputs, dict(layers=[layer("dense", 2, 3)])),
        ("dense", inputs, dict(layers=[layer("dense", 1, 3, None)])),
        ("dense", inputs, dict(layers=[("dense", [[1, NAN, 3]], [0], 1)])),
        ("dense", inputs, dict(layers=[("dense", [None], [0], 1)])),
        ("dense", inputs, dict(layers=[("dense", [[1, 2, 3]], [0, 0], 1)])),
        ("dense", inputs, dict(layers=[None])),
        ("dense", inputs, dict(layers=gru)),
        ("dense", inputs, dict()),
        ("gru", inputs, dict(layers=gru)),
        ("gru", list(NETWORK_INPUTS), dict(layers=gru)),
        ("gru", inputs, dict(layers=gru[:1])),
        ("gru", inputs, dict(layers=[layer("gru", 5, 3), gru[1]])),
        ("gru", inputs, dict(layers=[gru[0], layer("dense", 2, 2)])),
    ]
    param_cols = ("intercept", "coefficients", "trees", "layers")
    rows = [
        (i, 1, name, "SA", i + 1, at(0), features, *map(parameters.get, param_cols))
        for i, (name, features, parameters) in enumerate(models)
    ]
    valid_model = rows[0][6:]
    invalid_model = rows[2][6:]
    return rows + [
        (100, 1, "linear", "SA", 1, at(-1), *invalid_model),
        (101, 1, "linear", "SA", 3, at(-1), *valid_model),
        (102, 2, "linear", "NSW", 1, at(0), *invalid_model),
        (103, 2, "linear", "NSW", 1, at(0), *valid_model),
        (104, 4, "linear", "NSW", 1, at(0), *valid_model),
    ]
