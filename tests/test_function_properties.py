"""Column functions against plain Python on generated text."""

import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.functions import lenient_date, strip_text
from touchline.functions.text import WHITESPACE

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SPACEY = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab é")), max_size=6)
YEAR = st.integers(1, 2999).map(lambda y: f"{y:04d}") | st.sampled_from(["26", "20261"])
PART = st.integers(0, 39).map(lambda v: f"{v:02d}") | st.sampled_from(["1", "123"])
TIME = st.sampled_from(["", " 00:00:00", "T12:30", " 23:59:59.5", " 24:00", "T1:2", " 12:60", "x"])
DATEISH = st.builds(
    lambda y, m, d, t, pad: pad + f"{y}-{m}-{d}{t}" + pad, YEAR, PART, PART, TIME, st.sampled_from(["", " ", "\t"])
)
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$")


def _py_date(s):
    m = ISO.match(s.strip())
    if not m:
        return None
    try:
        return date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


@SETTINGS
@given(values=st.lists(SPACEY, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == [v.strip() for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(DATEISH, min_size=1, max_size=20))
def test_lenient_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    want = [_py_date(v) for v in values]
    assert got == want
