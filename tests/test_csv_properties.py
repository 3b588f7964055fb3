"""Property checks of the CSV sink and record parser on generated text."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelink.sources import csv as csvsrc

from helpers import bag

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

# Text with the characters that CSV has to escape, plus non-ASCII letters and spaces.
text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\'é日Σ\t;')), max_size=12),
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 5), text, text), max_size=15))
def test_csv_write_then_read_is_identity(spark, rows):
    import tempfile

    folder = tempfile.mkdtemp(prefix="cinelink-csv-") + "/out"
    df = spark.createDataFrame(rows, "id int, a string, b string")
    csvsrc.write_csv(df, folder)
    back = csvsrc.read_written_csv(spark, folder, "id int, a string, b string")
    assert bag(back.collect()) == bag(rows)


@SETTINGS
@given(st.lists(st.lists(text, min_size=24, max_size=24), min_size=1, max_size=10))
def test_record_parser_matches_python_csv(spark, records):
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(["" if f is None else f for f in fields])
        lines.append(buf.getvalue())
    df = spark.createDataFrame(list(enumerate(lines)), "record_no bigint, record string")
    got = [tuple(r)[1:] for r in csvsrc.parse_film_records_text(df, keep=["record_no"]).orderBy("record_no").collect()]
    want = []
    for line in lines:
        fields = next(csv.reader(io.StringIO(line, newline="")))
        want.append(tuple(f if f != "" else None for f in fields))
    assert got == want
