"""Tests that jobs handle valid JSON that Spark's built-in parser rejects. The payloads are synthetic."""

from datetime import date, datetime

import pytest
from starloom.plans.quality.payloads import json_column_check, payload_key_profile
from starloom.plans.warehouse.inserts import typed_insert
from tests import datasets
from tests.compare import assert_same_rows

TIME = datetime(2025, 1, 1)
# Each case is a JSON object member as (key, value, value type).
MEMBERS = {
    "deep": ("x", "[" * 1_001 + "]" * 1_001, "array"),
    "deeper": ("x", '{"[": ' * 20_000 + '"}"' + "}" * 20_000, "object"),
    "digits": ("x", f"[[{'7' * 1_001}]]", "array"),
    "name": ("n" * 50_001, "1", "number"),
    "wide name": ("山" * 20_000, f'{{"{"n" * 50_001}": "{"v" * 50_001}"}}', "object"),
}
PAYLOADS = {
    case: f'{{"{key}": {value}, "amount": 5}}'
    for case, (key, value, _) in MEMBERS.items()
}


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    def make_response_body(key: str, value: str, _value_type: str) -> str:
        result = f'"components": {{"{key}": {value}, "country_code": "xa"}}, "geometry": {{"lat": 1, "lng": 2}}'
        return f'{{"{key}": {value}, "results": [{{{result}}}, {value}]}}'

    events = [(1, case, TIME, payload, TIME) for case, payload in PAYLOADS.items()]
    return datasets.write(
        tmp_path_factory.mktemp("extreme"),
        users=[(1, *[None] * 7)],
        user_events=events
        + [(2, "conversion", TIME, payload, TIME) for payload in PAYLOADS.values()]
        + [(1, "cut", TIME, payload[:-1], TIME) for payload in PAYLOADS.values()],
        geocode_responses=[
            (i, case, make_response_body(*member))
            for i, (case, member) in enumerate(MEMBERS.items())
        ],
    )


def test_payload_key_profile_handles_extreme_json(spark, extreme_dir):
    profile_df = payload_key_profile(spark, extreme_dir).filter(
        "event_type != 'conversion'"
    )
    expected = [
        (case, key, value_type) for case, (key, _, value_type) in MEMBERS.items()
    ]
    expected += [(case, "amount", "number") for case in MEMBERS]
    assert_same_rows(
        profile_df.select("event_type", "payload_key", "value_kind"), expected
    )
