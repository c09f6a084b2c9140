"""Tests for the field parsers. The malformed inputs are synthetic."""

from fleetgen.functions import parsing
from fleetgen.schemas import STRING, record
from tests.rows import make_df, to_tuples


def assert_parses(parser, expected: dict) -> None:
    input_df = make_df(record(text=STRING), [(text,) for text in expected])
    assert dict(to_tuples(input_df.select("text", parser("text")))) == expected


def test_plant_id_is_parsed_from_name_suffix():
    valid = {"UNIT-40W-007": 7, "A-1-B-2": 2, "-0": 0, "Ç-" + "0" * 30 + "5": 5}
    boundary_cases = {f"A-{2**63 - 1}": 2**63 - 1, f"A-{2**63}": None}
    invalid = [None, "", "12", "A-", "A-X", "A-7 ", "A-7\n", "A- 7", "A-+7", "A-7/B"]
    invalid += ["A\N{EN DASH}7", "A-\N{ARABIC-INDIC DIGIT THREE}"]
    assert_parses(
        parsing.plant_id_in_name, valid | boundary_cases | dict.fromkeys(invalid)
    )


def test_parse_date_uses_first_ten_characters_and_ignores_utc_offset():
    same_day = [
        "2024-01-01",
        "2024-01-01T00:00:00+03:00",
        "2024-01-01 23:59-11:00",
        "2024-01-01x",
    ]
    invalid = [None, "", "2023-02-29", "2024-13-01", "2024-1-1", "2024"]
    invalid += ["01.01.2024", " 2024-01-01"]
    expected = dict.fromkeys(same_day, "2024-01-01") | {"2024-02-29": "2024-02-29"}
    assert_parses(parsing.parse_date, expected | dict.fromkeys(invalid))


def test_parse_hour_accepts_three_formats():
    valid = {text: h for h in range(24) for text in (f"{h}", f"{h:02}", f"{h:02}:00")}
    invalid = [None, "", "24", "24:00", "--:--", "07:30", "7:00", "007", "-1", "7.0"]
    invalid += [" 7", "7\n"]
    assert_parses(parsing.parse_hour, valid | dict.fromkeys(invalid))


def test_mwh_parsers_accept_finite_numbers_and_default_to_null_or_zero():
    valid = {
        "1e2": 100,
        "-0.4": -0.4,
        " 4.5 ": 4.5,
        "+.5": 0.5,
        "5.": 5,
        "1.2E-03": 0.0012,
    }
    boundary_cases = {"0.1234567": 0.123457, "999999999999": 999999999999, "1e-50": 0}
    invalid = [None, "", "-", "n/a", "NaN", "inf", "1,5", "2 MWh", "1d"]
    invalid += ["\N{ARABIC-INDIC DIGIT THREE}", "1e12", "1e99999999"]
    assert_parses(parsing.parse_mwh, valid | boundary_cases | dict.fromkeys(invalid))
    assert_parses(parsing.mwh_or_zero, valid | dict.fromkeys(invalid, 0))
