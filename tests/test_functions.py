"""Tests for column functions on boundary and malformed values. All test data is synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import T0, make_input_df, ms_to_datetime, collect_tuples
from watchglass.functions import (
    delimited,
    entity_types,
    grades,
    names,
    numbers,
    text,
    times,
)
from watchglass.operators.payments import parse_location_fields


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(column_func, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        ).coalesce(1)
        assert (
            dict(input_df.select("value", column_func(col("value"))).collect()) == cases
        )

    return assert_cases


def test_name_normalisation(check):
    cases = {
        " Acme \t Ltd. ": "ACME LIMITED.",
        "ltdx plc": "LTDX PLC",
        "corp-inc": "CORPORATION-INCORPORATED",
        "éinc inc_ 1ltd": "ÉINC INC_ 1LTD",
        "a\xa0ltd": "A\xa0LIMITED",
        None: "",
    }
    check(names.normal_name, cases)
    check(lambda name: names.normal_name(names.normal_name(name)), cases)


def test_list_name_key_preserves_spaces_around_stripped_characters(check):
    check(
        names.list_name_key,
        {
            "A & B Plc": "A  B PUBLIC LIMITED COMPANY",
            "L.t.d": "LIMITED",
            "Иван Ким": " ",
            "": "",
        },
    )


def test_word_tokenization(check):
    check(
        text.words,
        {
            "(O'Neil), a-b ... Café\x0bx\xa0y": ["o'neil", "ab", "café", "x\xa0y"],
            "": [],
            None: None,
        },
    )


def test_key_value_parsing(check):
    cases = {
        "a=1&b&a=2": {"a": "2"},
        "a=b=c&=x&A=": {"a": "b=c", "": "x", "A": ""},
        "&&": {},
        "": {},
        None: None,
    }
    check(text.key_values, cases)


def test_truncate_context_at_any_position(check):
    long_text = "".join(map(chr, range(0x1F600, 0x1F600 + 120)))
    cases = {
        0: long_text[:50],
        60: long_text[10:110],
        160: long_text[110:],
        -20: long_text[:30],
        -50: "",
        2**31 - 1: "",
    }
    check(
        lambda pos: text.truncate_context(lit(long_text), pos),
        {pos: f"...{snippet}..." for pos, snippet in cases.items()},
        "int",
    )
    check(
        lambda context: text.truncate_context(context, lit(7)),
        {"x" * 100: "x" * 100, None: ""},
    )


def test_csv_line_splitting(check):
    cases = {
        'a, "b,c" ,d': ["a", "b,c", "d"],
        'a"b,c"d,e': ["ab,cd", "e"],
        '"a ""b"", c",': ["a b, c", ""],
        'a,"open,quote': ["a", "open,quote"],
        ",,": ["", "", ""],
        "": [""],
        '"x"y' * 20_000: ["xy" * 20_000],
    }
    check(delimited.comma_fields, cases)


def test_parse_decimal(check):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1,5", "NaN", "Infinity", "1d", "0x1p3", "1e999", None]
    )
    check(
        numbers.parse_decimal, {"7": 7.0, "-0.5": -0.5, "1e-4": 0.0001, **invalid_cases}
    )


def test_plain_number_avoids_scientific_notation_for_amounts(check):
    cases = {
        12.0: "12.0",
        12.75: "12.75",
        2.5e7: "25000000.0",
        -12345678.9: "-12345678.9",
        0.0005: "0.0005",
        None: None,
    }
    check(numbers.plain_number, cases, "double")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_functions_ignore_session_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    dst_gap_ms = times.epoch_ms("2025-03-09 02:30:00")
    invalid_cases = dict.fromkeys(
        [
            "2025-02-30 10:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01T10:00:00",
            "2025-3-1 1:00:00",
        ]
    )
    check(times.parse_time, {"2025-03-09 02:30:00": dst_gap_ms, **invalid_cases})
    check(
        times.parse_minute,
        {"2025-03-09 02:30": dst_gap_ms, "2025-03-09 02:30:00": None},
    )
    check(
        times.parse_day,
        {
            "2025-03-01": T0,
            **dict.fromkeys(["2025-02-29", "2025-3-1", "2025-03-01 ", "01/03/2025"]),
        },
    )
    check(
        times.time_text,
        {dst_gap_ms + 999: "2025-03-09 02:30:00", -1: "1969-12-31 23:59:59"},
        "bigint",
    )
    check(times.partition_day, {T0 - 1: "20250228", T0: "20250301"}, "bigint")


def test_event_time_falls_back_to_record_time_then_ingest_time(spark):
    timestamps = [(5, 6), (0, 6), (None, 6), (-1, 0), (None, None)]
    payments_df = make_input_df(
        spark,
        "payments",
        [
            {"timestamp_ms": a, "ts_ms": b, "ingest_time": ms_to_datetime(T0)}
            for a, b in timestamps
        ],
    )
    assert collect_tuples(
        payments_df.orderBy("msg_id").select(
            times.event_ms(), times.event_time_source()
        )
    ) == [
        (5, "timestamp_ms"),
        (6, "ts_ms"),
        (6, "ts_ms"),
        (T0, "ingest_time"),
        (T0, "ingest_time"),
    ]


def test_risk_level_and_severity_boundaries(check):
    check(grades.risk_level, {0.39: "LOW", 0.4: "MEDIUM", 0.7: "HIGH"}, "double")
    check(
        lambda explicit_level: grades.risk_level(lit(0.9), explicit_level),
        {"LOW": "LOW", "": "HIGH", None: "HIGH"},
    )
    check(
        lambda score: grades.severity(grades.round_score(score)),
        {0.6: 1, 0.61: 2, 0.7 + 1e-12: 2, 0.9: 4, 1.0: 5},
        "double",
    )
    check(
        grades.severity_text,
        {1: "VERY LOW", 5: "VERY HIGH", 0: "UNKNOWN", 6: "UNKNOWN"},
        "int",
    )


def test_entity_types(check):
    check(
        entity_types.type_code,
        {"GENERIC": 0, "RISK_INDICATOR": 12, "COMPANY": 0, None: 0},
    )
    check(
        entity_types.type_name,
        {9: "SANCTIONED_ENTITY", 13: "UNKNOWN", -1: "UNKNOWN"},
        "int",
    )
    check(
        entity_types.type_description,
        {"PEP": "Politically exposed person", "COMPANY": "COMPANY"},
    )
    free_text_cases = {
        "politically exposed person": "INDIVIDUAL",
        "Partnership": "VESSEL",
        "": "SANCTIONED_ENTITY",
        None: "GENERIC",
    }
    check(entity_types.type_from_wording, free_text_cases)


def test_parse_location_fields_handles_malformed_json(spark):
    defaults = (0.0, 0.0, 0, None, None)
    invalid_objects = [
        None,
        "",
        "null",
        "[{}]",
        '{"lat":1',
        '{"lat":1} x',
        '{"lat":1},{}',
        "{'lat':1}",
        '{"lat":1,}',
        "{}]",
    ]
    # JSON injection cases, crafted to close any brackets the parser might wrap around the input.
    invalid_objects += [
        '{"lat":1.5}],"x":[1',
        '{"lat":1}],"found":[{"lat":999}',
        '{"lat":1},{}],"x":[1',
        '{"lat":1}]}',
    ]
    cases = {
        '{"lat":1.5,"town":"a","extra":{"k":1,"k":2},"long":2}': (
            True,
            1.5,
            2.0,
            0,
            "a",
            None,
        ),
        '{"lat":1.5,"other":{"k":1,"k":2},"damage":"x"}': (
            True,
            1.5,
            0.0,
            0,
            None,
            None,
        ),
        '{"lat":1.5,"extra":{"k":1,"k":2},}': (False, *defaults),
        '{"lat":1.5,"long":"-2","accuracy":"7","town":"Å","extra":"{\\"terminal\\":\\"T\\"}"}': (
            True,
            1.5,
            -2.0,
            7,
            "Å",
            "T",
        ),
        ' {"lat":true,"long":1e2,"accuracy":5.0,"town":3,"extra":{"terminal":"T"}} ': (
            True,
            0.0,
            100.0,
            0,
            None,
            None,
        ),
        '{"lat":"NaN","Long":3,"accuracy":99999999999999999999,"extra":"{broken"}': (
            True,
            *defaults,
        ),
        **dict.fromkeys(invalid_objects, (False, *defaults)),
    }
    payments_df = make_input_df(
        spark, "payments", [{"location_data": location} for location in cases]
    )
    assert collect_tuples(
        parse_location_fields(payments_df).orderBy("msg_id").drop("msg_id")
    ) == list(cases.values())
