"""Test JSON encoding and decoding of ticks. All payloads are synthetic, and many are intentionally malformed."""

import json
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, at, make_dataframe, values
from tickloom.operators.codec import dead_letters, decode_ticks, encode_ticks
from tickloom.plans.publishing import republish_ticks
from tickloom.schemas import MESSAGE_SCHEMA, TICK_SCHEMA
from tickloom.sources.tables import load

VALID_TICK = {
    "event_id": "e01",
    "symbol": "AAA",
    "exchange": "NSE",
    "price": 100.5,
    "volume": 10,
    "event_time": at("09:15"),
    "source": "test",
}
NULL_TICK = dict.fromkeys(VALID_TICK)


def make_payload(**overrides: str) -> bytes:
    """Serialize ``VALID_TICK``, overriding or adding fields with the given raw JSON text."""
    fields = {
        name: json.dumps(value, default=datetime.isoformat)
        for name, value in VALID_TICK.items()
    } | overrides
    return (
        "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"
    ).encode()


# Each case is (payload, decoded fields that differ from VALID_TICK, dead-letter reason or bad fields).
CASES = [
    (make_payload(), {}, None),
    (b" \n" + make_payload() + b"\t", {}, None),
    (make_payload(book='{"price": "x", "levels": [[1]]}', Symbol='"BBB"'), {}, None),
    (b"{}", NULL_TICK, None),
    (make_payload() + b',"x":1', NULL_TICK, "not_object"),
    (make_payload() + b',"complete":true} junk', NULL_TICK, "not_object"),
    (b'1,"tick":' + make_payload(), NULL_TICK, "not_object"),
    (make_payload() + b',{"volume":1}] junk', NULL_TICK, "not_object"),
    (make_payload() + b"," + make_payload(), NULL_TICK, "not_object"),
    (make_payload(event_time='"20240102T091500Z"'), {}, None),
    (make_payload(event_time='"20240102T1445+0530"'), {}, None),
    (
        make_payload(event_time='"2024-01-02T09:15:00,5Z"'),
        {"event_time": at("09:15:00.5")},
        None,
    ),
    (
        make_payload(price="null", exchange="null"),
        {"price": None, "exchange": None},
        None,
    ),
    (make_payload(symbol=r'" aé\"\n"'), {"symbol": ' aé"\n'}, None),
    (
        make_payload(symbol="12", source="[true]"),
        {"symbol": "12", "source": "[true]"},
        None,
    ),
    (make_payload(price="7"), {"price": 7.0}, None),
    (make_payload(price="-1.5e2"), {"price": -150.0}, None),
    (make_payload(price="NaN"), {"price": math.nan}, None),
    (make_payload(price='"NaN"'), {"price": math.nan}, None),
    (make_payload(price="Infinity"), {"price": math.inf}, None),
    (make_payload(price='"-Infinity"'), {"price": -math.inf}, None),
    (make_payload(price='"+INF"'), {"price": None}, "price"),
    (make_payload(price='"1.5"'), {"price": None}, "price"),
    (make_payload(price="true"), {"price": None}, "price"),
    (make_payload(price='{"bid": [1]}'), {"price": None}, "price"),
    (make_payload(volume=str(2**63 - 1)), {"volume": 2**63 - 1}, None),
    (make_payload(volume=str(2**63)), {"volume": None}, "volume"),
    (make_payload(volume="12.0"), {"volume": None}, "volume"),
    (make_payload(volume='"12"'), {"volume": None}, "volume"),
    (
        make_payload(volume='""', price='""'),
        {"price": None, "volume": None},
        "price,volume",
    ),
    (make_payload(event_time='"2024-01-02T09:15:00"'), {}, None),
    (make_payload(event_time='"2024-01-02T09:15Z"'), {}, None),
    (make_payload(event_time='"2024-01-02T14:45:00+05:30"'), {}, None),
    (make_payload(event_time='"2024-01-02T04:15:00-0500"'), {}, None),
    (
        make_payload(event_time='"2024-01-02T09:15:00.123456789Z"'),
        {"event_time": at("09:15:00.123456")},
        None,
    ),
    (make_payload(event_time="1704186900"), {}, None),
    (make_payload(event_time='"1704186900"'), {"event_time": None}, "event_time"),
    (make_payload(event_time="1704186900.5"), {"event_time": None}, "event_time"),
    (make_payload(event_time=str(10**17)), {"event_time": None}, "event_time"),
    (make_payload(event_time='"2024"'), {"event_time": None}, "event_time"),
    (
        make_payload(event_time='"2024-02-30T09:15:00"'),
        {"event_time": None},
        "event_time",
    ),
    (None, NULL_TICK, "empty"),
    (b"", NULL_TICK, "empty"),
    (b" ", NULL_TICK, "not_object"),
    (b"null", NULL_TICK, "not_object"),
    (b"oops", NULL_TICK, "not_object"),
    (b"[" + make_payload() + b"]", NULL_TICK, "not_object"),
    (make_payload()[:-1], NULL_TICK, "not_object"),
    (make_payload()[:-3], NULL_TICK, "not_object"),
    (make_payload() + b"}", NULL_TICK, "not_object"),
    (make_payload() + make_payload(), NULL_TICK, "not_object"),
    (make_payload().replace(b"AAA", b"A\xffA"), NULL_TICK, "not_object"),
    (make_payload().replace(b'"', b"'"), NULL_TICK, "not_object"),
]


@pytest.fixture(scope="module")
def outcomes(spark) -> tuple[dict, dict]:
    messages_df = make_dataframe(
        spark,
        [{"value": case[0], "offset_no": n} for n, case in enumerate(CASES)],
        MESSAGE_SCHEMA,
    )
    ticks = values(
        decode_ticks(messages_df, keep=["offset_no"]), "offset_no", *TICK_SCHEMA.names
    )
    errors = values(
        dead_letters(messages_df.union(messages_df)),
        "offset_no",
        "coalesce(bad_fields, reason)",
        "value",
    )
    assert len(errors) == len({offset for offset, *_ in errors})
    return {offset: tick for offset, *tick in ticks}, {
        offset: error for offset, *error in errors
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_decoding(outcomes, number):
    payload, overrides, expected_error = CASES[number]
    ticks, errors = outcomes
    assert list(map(str, ticks[number])) == list(
        map(str, (VALID_TICK | overrides).values())
    ), payload
    assert errors.get(number) == (expected_error and [expected_error, payload])


TEXT_STRATEGY = st.none() | st.text()
TICK_STRATEGY = st.fixed_dictionaries(
    {
        "event_id": TEXT_STRATEGY,
        "symbol": TEXT_STRATEGY,
        "exchange": TEXT_STRATEGY,
        "price": st.none() | st.floats(),
        "volume": st.none() | st.integers(-(2**63), 2**63 - 1),
        "event_time": st.none()
        | st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        "source": TEXT_STRATEGY,
    }
)


@given(st.lists(TICK_STRATEGY, min_size=1, max_size=30))
def test_encode_decode_round_trip(spark, ticks):
    ticks_df = make_dataframe(spark, ticks, TICK_SCHEMA)
    exact_exprs = ["*", "string(price) AS digits"]
    assert_same_rows(
        decode_ticks(encode_ticks(ticks_df)).selectExpr(*exact_exprs),
        ticks_df.selectExpr(*exact_exprs),
    )


def test_republished_records_round_trip_with_stdlib_json(spark, data_dir):
    ticks = {
        (row[1], row[5]): row
        for row in values(load(spark, data_dir, "silver_ticks"), *TICK_SCHEMA.names)
    }
    for key, event_time, value in values(
        republish_ticks(spark, data_dir), "record_key", "event_time", "record_value"
    ):
        fields = json.loads(value)
        assert list(fields) == TICK_SCHEMA.names
        fields["event_time"] = datetime.fromisoformat(fields["event_time"])
        assert tuple(fields.values()) == ticks.pop((key, event_time))
    assert not ticks
