"""Generate small random tables full of nulls, duplicates, ties, malformed values and skewed keys.

All data is synthetic, including the deliberately corrupted response bodies.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from pagelake.catalog import BAR_FIELDS, BAR_NUMERIC_FIELDS
from tests.support import create_arrow_table, timestamp_at

CODES = [f"{number:06d}.XA" for number in range(12)]
CODES += [
    "",
    "a,b",
    " 000001.XA",
    "000001.xa",
    'q"\\',
    "line\nbreak",
    "cr\r\nlf",
    "ｚ",
    "𠮷",
    "#",
]
DAYS = [
    "20191231",
    "20200101",
    "20200102",
    "20200229",
    "20200413",
    "20200630",
    "20200701",
]
DAYS += ["20201224", "20201231", "20210105", "20210331", "20210430", "20210503"]
EDGE_CASE_DAYS = [
    None,
    "",
    "20200230",
    "2020-01-02",
    "20200101\n",
    "２０２００１０１",
    "00000101",
    "00010101",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " pad ",
    "NA",
    "null",
    "007",
    "银行",
    "保险",
    'a,"b"',
    "x\ry",
    "\\",
    "\ufeffx",
    '"',
]
FLOAT_VALUES = [None, 0.0, 1.5, -2.25, 0.1 + 0.2, 1e-7, 1e21, 123456789.125, 5e-324]
COUNT_STRINGS = [
    None,
    "",
    "0",
    "1",
    "2",
    "7",
    "003",
    "-1",
    "1.5",
    "1234567890",
    " 2",
    "２",
]
ENDPOINTS = ["daily", "daily", "daily", "stock_basic", "index_weight", "fund_nav"]
RESPONSE_CODES = [0, 0, 0, 0, None, -1, 40203, 40203, 500, 503, 40001]
ENDPOINT_FIELDS = {
    "daily": BAR_FIELDS,
    "stock_basic": ["ts_code", "name", "industry", "area", "list_status", "list_date"],
    "index_weight": ["index_code", "con_code", "trade_date", "weight"],
    "fund_nav": ["ts_code", "nav_date", "unit_nav", "net_asset"],
}
EDGE_CASE_CELLS = [
    None,
    "",
    "--",
    "1,204.5",
    "1.5",
    " 1",
    "1e2",
    "NaN",
    "0x1",
    "1d",
    "+1",
    "01",
    True,
    7,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    "<html>down</html>",
    '{"code":0,"data":{"fields":["a"],"items":[[1]',
    '{"code":0} and more',
    '{"code":0}{"code":0}',
    '{"code":0},{"code":0}',
    '{"code":0}]}',
    '{"code":0},null]} junk',
    '[{"code":0}]',
    "{'code':0}",
    '{"code":"0"}',
    '{"code":0.5}',
    '{"code":false}',
    '{"code":3000000000}',
    '{"code":0,"msg":5}',
    '{"code":0,"data":[]}',
    '{"code":0,"data":""}',
    '{"code":0,"data":{"fields":"a"}}',
    '{"code":0,"data":{"fields":[1]}}',
    '{"code":0,"data":{"items":[1]}}',
    '{"code":0,"data":{"items":{}}}',
]
NO_DATA_BODIES = [
    '{"code":0}',
    ' {"data":null,"code":0,"x":[1]}\n',
    '{"code":0,"data":{"items":null}}',
]


def write_adversarial_tables(output_dir: Path, seed: int) -> str:
    """Write all catalog tables, satisfying only the invariants that jobs may rely on."""
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    chunks = _chunks(rng, runs)
    tables = {
        "stock_basic": _generate_stocks(rng),
        "daily": _generate_bars(rng),
        "index_weight": _generate_index_members(rng),
        "pull_runs": runs,
        "chunks": chunks,
        "chunk_progress": _add_duplicates(rng, _generate_progress_entries(rng, chunks)),
        "responses": _add_duplicates(rng, _generate_responses(rng, chunks)),
        "request_log": _add_duplicates(rng, _calls(rng)),
        "api_limits": _generate_api_limits(rng),
        "limit_changes": _add_duplicates(rng, _changes(rng)),
        **_generate_extra_endpoint_tables(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(create_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 40


def _random_ts_code(rng):
    return rng.choice(
        [CODES[1], rng.choice(CODES), rng.choice([*CODES, None, "unknown"])]
    )


def _random_date(rng):
    return rng.choice(EDGE_CASE_DAYS if rng.random() < 0.15 else DAYS)


def _generate_stocks(rng):
    return [
        {
            "ts_code": code,
            **{
                name: rng.choice(EDGE_CASE_STRINGS)
                for name in ("name", "industry", "area")
            },
            "list_status": rng.choice(["L"] * 12 + ["l", "L ", "D", None]),
            "list_date": _random_date(rng),
        }
        for code in [*CODES, "without bars"]
    ]


def _generate_bars(rng):
    return [
        {
            "row_id": row_id,
            "ts_code": _random_ts_code(rng),
            "trade_date": _random_date(rng),
            **{name: rng.choice(FLOAT_VALUES) for name in BAR_NUMERIC_FIELDS},
        }
        for row_id in rng.sample(range(-200_000, 400_000), 900)
    ]


def _generate_index_members(rng):
    return [
        {
            "row_id": row_id,
            "index_code": rng.choice(
                ["1.IX"] * 12 + ["2.IX", "2.ix", "", "1.IX,2.IX", None]
            ),
            "con_code": _random_ts_code(rng),
            "trade_date": rng.choice([DAYS[-1], _random_date(rng), _random_date(rng)]),
            "weight": rng.choice(FLOAT_VALUES),
        }
        for row_id in rng.sample(range(10**6), 1000)
    ]


def _generate_extra_endpoint_tables(rng):
    decimal_values = [
        None,
        Decimal("0"),
        Decimal("1e-20"),
        Decimal("-123456789012.12345678901234567891"),
    ]
    field_factories = {
        "fund_nav": lambda: {
            "nav_date": _random_date(rng),
            "unit_nav": rng.choice(decimal_values),
        },
        "stk_factor": lambda: {
            "trade_date": _random_date(rng),
            "halted": rng.choice([None, False, True]),
            "grade": rng.choice(EDGE_CASE_STRINGS),
            "bands": rng.choice([None, [], [1, None]]),
            "serial_no": rng.choice([None, Decimal(2**64)]),
            "factor_01": rng.choice([*FLOAT_VALUES, float("nan")]),
        },
        "company_notice": lambda: {
            "ann_date": _random_date(rng),
            "content": rng.choice(EDGE_CASE_STRINGS),
        },
        "market_days": lambda: {
            "calendar_code": rng.choice(["MAIN", "X"]),
            "cal_date": _random_date(rng),
        },
    }
    return {
        name: [
            {"row_id": row_id, "ts_code": _random_ts_code(rng), **generate_fields()}
            for row_id in range(60)
        ]
        for name, generate_fields in field_factories.items()
    }


def _random_params(rng, max_params):
    param_factories = {
        "ts_code": lambda: rng.choice(
            [_random_ts_code(rng), ",".join(rng.choices(CODES, k=3))]
        ),
        "trade_date": lambda: rng.choice(
            [_random_date(rng), ",".join(rng.choices(DAYS, k=2))]
        ),
        "start_date": lambda: _random_date(rng),
        "end_date": lambda: _random_date(rng),
        "offset": lambda: rng.choice(COUNT_STRINGS),
        "limit": lambda: rng.choice(COUNT_STRINGS),
        "industry": lambda: rng.choice([*EDGE_CASE_STRINGS, "银行,保险,", "NA,007"]),
        "list_status": lambda: rng.choice(["L", "L,D", ""]),
        "index_code": lambda: rng.choice(["1.IX", "指数", None]),
        rng.choice(
            ["fields", "备注", "a b", "", "TS_CODE", "close"]
        ): lambda: rng.choice(EDGE_CASE_STRINGS),
    }
    return [
        (key, param_factories[key]())
        for key in rng.sample(list(param_factories), rng.randint(0, max_params))
    ]


def _generate_runs(rng):
    flags = ("concurrent", "detect_limit", "skip_existing", "continue_on_error")
    return [
        {
            "run_id": run_id,
            "account_id": rng.randint(1, 5),
            "api_name": ENDPOINTS[run_id % len(ENDPOINTS)],
            "fields": rng.choice(
                ["", "", "", ",", "ts_code, close,close,close,nothing"]
            ),
            "base_params": _random_params(rng, rng.choice([0, 2])),
            "auto_paging": rng.random() < 0.8,
            "max_pages": rng.choice([None, None, 0, -1, 3]),
            "limit_per_request": rng.choice([None, 0, -5, 2, 5]),
            "output_dir": rng.choice(["one", "one", "two"]),
            "file_format": rng.choice(["csv", "csv", "csv", "parquet", "CSV", ""]),
            "started_at": timestamp_at(rng.randint(0, 5)),
            **{flag: rng.random() < 0.5 for flag in flags},
        }
        for run_id in range(36)
    ]


def _chunks(rng, runs):
    chunk_ids = iter(rng.sample(range(1000), 1000))
    return [
        {
            "chunk_id": next(chunk_ids),
            "run_id": run["run_id"],
            "api_name": run["api_name"],
            "chunk_index": index * rng.choice([1, 1, 1, 1_000_003]),
            "params": _random_params(rng, 3),
            "queued_at": timestamp_at(rng.randint(0, 3)),
        }
        for run in [*runs, {"run_id": 999, "api_name": "daily"}]
        for index in range(50 if run["run_id"] == 0 else rng.choice([0, 1, 3, 8]))
    ]


def _generate_progress_entries(rng, chunks):
    return [
        {
            "entry_id": entry_id,
            "chunk_id": rng.choice(chunks)["chunk_id"] if rng.random() < 0.9 else -1,
            "stage": rng.choice(["started", "done", "done", "failed", "DONE", None]),
            "logged_at": timestamp_at(rng.randint(0, 2)),
        }
        for entry_id in range(200)
    ]


def _generate_responses(rng, chunks):
    rows = []
    unknown_chunk = {"chunk_id": -1, "api_name": "daily"}
    for chunk in [*rng.sample(chunks, len(chunks) * 9 // 10), unknown_chunk]:
        # Start some chunks just below a power of two so they cross a block boundary.
        offset = rng.choice([0, 0, 2**16 - 4, 2**28 - 2])
        failure_rate = rng.choice([0, 0, 0.3])
        for _ in range(rng.choice([1, 2, 4, 9])):
            for attempt in range(rng.choice([1, 1, 1, 2, 5])):
                rows.append(
                    {
                        "response_id": len(rows) * 7919 % 10007,
                        "chunk_id": chunk["chunk_id"],
                        "api_name": chunk["api_name"],
                        "page_offset": offset,
                        "page_limit": rng.choice([2, 2, 2, 2, 3, None]),
                        "attempt": attempt,
                        "received_at": timestamp_at(
                            rng.choice([1, 1.5, 86_399, 86_400])
                        ),
                        "body": _random_response_body(
                            rng, ENDPOINT_FIELDS[chunk["api_name"]], failure_rate
                        ),
                    }
                )
            offset += rng.choice([2, 2, 2, 2, 2, 1, 3])
    return rows


def _random_response_body(rng, fields, failure_rate):
    if rng.random() < failure_rate:
        error = {
            "code": rng.choice([-1, 503, 40203, 40001]),
            "msg": rng.choice(EDGE_CASE_STRINGS),
        }
        return rng.choice([json.dumps(error), rng.choice(MALFORMED_BODIES)])
    if rng.random() < 0.05:
        return rng.choice(NO_DATA_BODIES)
    if rng.random() < 0.3:
        fields = rng.sample(
            [*fields, "extra", fields[0], "CLOSE"], len(fields) + rng.randint(-1, 3)
        )
    items = [
        [*[_random_cell(rng, name) for name in fields], "surplus"][
            : len(fields) + length_delta
        ]
        for length_delta in rng.choices(
            [0, -1, 1], [10, 1, 1], k=rng.choice([2, 2, 2, 2, 0, 0, 1, 5])
        )
    ]
    has_more = rng.choice([True, True, True, 1, None, None, None, "false", 2, False, 0])
    return json.dumps(
        {"data": {"items": items, "has_more": has_more, "fields": fields}, "code": 0}
    )


def _random_cell(rng, field_name):
    if field_name.endswith("code"):
        return _random_ts_code(rng)
    if field_name.endswith("date"):
        return 20200102 if rng.random() < 0.05 else _random_date(rng)
    if field_name in ENDPOINT_FIELDS["stock_basic"]:
        return rng.choice(EDGE_CASE_STRINGS)
    if field_name == "extra":
        return rng.choice([1, 2, 2**63, True, [1, 2], {"a": None}, None])
    return rng.choice(EDGE_CASE_CELLS if rng.random() < 0.05 else FLOAT_VALUES)


def _random_account_endpoint(rng):
    return {
        "account_id": rng.choice([1, 1, 1, 2, 3, 4]),
        "api_name": rng.choice(ENDPOINTS),
    }


def _calls(rng):
    burst_starts = [0, 280, 3580, 86_380, 21 * 86_400 - 30]
    return [
        {
            "call_id": call_id,
            **_random_account_endpoint(rng),
            "sent_at": timestamp_at(
                rng.choice(burst_starts)
                + rng.randrange(0, 130, 10)
                + rng.choice([0, 0, 1e-6])
            ),
            "purpose": rng.choice(["data", "data", "data", "size_probe", "rate_probe"]),
            "request_id": rng.choice([0, rng.randint(1, 60), rng.randint(1, 600)]),
            "attempt": rng.choice([0, 0, 0, 1, 2]),
            "page_limit": rng.choice([None, None, 5000]),
            "code": rng.choice(RESPONSE_CODES),
            "n_rows": rng.choice([None, 0, 17, 2000, 2000, 5000]),
            "has_more": rng.choice([None, True, False]),
            "latency_ms": rng.choice([None, 0, 9000, 8900, 8899, 2**31 - 1]),
        }
        for call_id in rng.sample(range(10**5), 1500)
    ]


def _random_limit_values(rng):
    return {
        "limit_per_request": rng.choice([None, 0, 2000, 5000]),
        "rate_limit": rng.choice([None, 0, -1, 1, 2, 3, 7]),
    }


def _generate_api_limits(rng):
    return [
        {
            "line_id": line_id,
            **_random_account_endpoint(rng),
            **_random_limit_values(rng),
            "last_updated": rng.choice(EDGE_CASE_STRINGS),
        }
        for line_id in range(20)
    ]


def _changes(rng):
    return [
        {
            "change_id": change_id,
            **_random_account_endpoint(rng),
            **_random_limit_values(rng),
            "change_kind": rng.choice(["save", "save", "remove", "SAVE"]),
            "changed_at": timestamp_at(rng.randint(0, 2)),
        }
        for change_id in range(15)
    ]
