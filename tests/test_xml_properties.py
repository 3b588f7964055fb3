"""Property check of the document parser against ElementTree on generated dump documents."""

from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelink.sources.staging import article_rows

import reference_parsers as ref
from helpers import bag

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))

value = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab &<>'\"é日 \n\t")), max_size=10),
)


@st.composite
def document(draw):
    parts = ["<doc>"]
    for tag in ("title", "url", "abstract"):
        v = draw(value)
        if v is None:
            continue
        parts.append(f"<{tag}/>" if v == "" and draw(st.booleans()) else f"<{tag}>{escape(v)}</{tag}>")
    parts.append("</doc>")
    doc = "\n".join(parts)
    if draw(st.integers(0, 5)) == 0:
        # A made-up document cut off at a random point, as a broken dump would hold.
        doc = doc[: draw(st.integers(1, len(doc) - 1))]
    return doc


@SETTINGS
@given(st.lists(document(), min_size=1, max_size=12))
def test_document_parser_matches_elementtree(spark, docs):
    df = spark.createDataFrame(list(enumerate(docs)), "doc_no bigint, doc string")
    assert bag(article_rows(df).collect()) == bag(ref.xml_doc(d) for d in docs)
