"""Column functions against plain-Python versions on generated inputs, many values per Spark job."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesflow.functions.codes import PRODUCT_CODE_PREFIXES, product_code
from salesflow.functions.dates import file_name_time, parse_text_date

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

digits = st.text(alphabet="0123456789", min_size=0, max_size=10)
dashed = st.builds(
    lambda y, m, d: f"{y}-{m}-{d}",
    st.text("0123456789", min_size=4, max_size=4),
    st.text("0123456789", min_size=2, max_size=2),
    st.text("0123456789", min_size=2, max_size=2),
)
real_days = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))
date_texts = st.one_of(
    digits,
    dashed,
    real_days.map(lambda d: d.strftime("%Y%m%d")),
    real_days.map(lambda d: d.strftime("%Y-%m-%d")),
    st.text(max_size=12),
)


def python_date(text):
    for pattern, fmt in ((r"\d{8}", "%Y%m%d"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


@SETTINGS
@given(st.lists(date_texts, min_size=20, max_size=120))
def test_text_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_text_date("v")).collect()]
    assert got == [python_date(v) for v in values]


def python_product_code(pid):
    for prefix, code in PRODUCT_CODE_PREFIXES:
        if pid.startswith(prefix):
            return code
    m = re.search(r"-([^0-9]+)", pid)
    return m.group(1) if m else "UNK"


ids = st.text(alphabet="AB-CAN MAXJTECHirCLOF 0123456789한글", min_size=0, max_size=20)
prefixed = st.builds(lambda p, rest: p + rest, st.sampled_from([p for p, _ in PRODUCT_CODE_PREFIXES]), ids)


@SETTINGS
@given(st.lists(st.one_of(ids, prefixed), min_size=20, max_size=120))
def test_product_codes_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(product_code("v")).collect()]
    assert got == [python_product_code(v) for v in values]


def python_stamp(path):
    m = re.search(r"sales_(\d{4}-\d{2}-\d{2}_\d{6})\.parquet", path, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y-%m-%d_%H%M%S")
    except ValueError:
        return None


stamps = st.builds(
    lambda folder, d, hms, tail: f"{folder}/sales_{d}_{hms}.parquet{tail}",
    st.sampled_from(["landing", "a/b", "x"]),
    st.one_of(real_days.map(lambda d: d.strftime("%Y-%m-%d")), dashed),
    st.text("0123456789", min_size=6, max_size=6),
    st.sampled_from(["", ".bak", "/part-0"]),
)


@SETTINGS
@given(st.lists(st.one_of(stamps, st.text(max_size=30)), min_size=20, max_size=120))
def test_file_stamps_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(file_name_time("v")).collect()]
    assert got == [python_stamp(v) for v in values]
