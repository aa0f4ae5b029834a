import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.terms import TokenizedTexts
from tests.llm.support import lower


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB É😀.\n\0", max_size=8), min_size=1, max_size=5))
def test_terms_and_offsets_match_regex_tokenization(texts):
    terms = TokenizedTexts.of(pa.array(["unused", *texts], pa.string())[1:], b" .\n")
    text_indices = terms.words.owners()
    offsets = terms.code_points(
        np.stack([terms.starts, terms.ends, terms.bounds[text_indices]])
    )
    tokens = terms.words.vocabulary.take(terms.words.codes).to_pylist()
    actual = zip(
        text_indices,
        tokens,
        *(offsets[:2] - offsets[2]),
        terms.follows(b"."),
        strict=True
    )
    after_word = re.compile(r"[^ .\n][ \n]+\Z")
    assert list(actual) == [
        (
            text_index,
            match[0],
            *match.span(),
            bool(after_word.search(text[: match.start()])),
        )
        for text_index, text in enumerate(map(lower, texts))
        for match in re.finditer(r"[^ .\n]+", text)
    ]
