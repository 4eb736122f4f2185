"""Text blocks of pages whose markup is not tidy."""

import pytest

from rosterflow.llm.main_text import page_blocks


@pytest.mark.parametrize("before", [
    '<svg class="logo" viewBox="0 0 9 9"/>', "<math/>", "<select>", "<object data=x>", "<canvas>", "<noscript>", "<svg>",
    "<svg><svg/><path d=x></svg>", "<svg><svg><text>no</text></svg><text>no</text></svg>", "<script>'<svg>'</script>"])
@pytest.mark.parametrize("after", ["", "<svg><text>no</text></svg><select><option>no</select><canvas>no</canvas>"
                                       "<object>no</object><noscript>no</noscript><math>no</math>"])
def test_text_after_elements_without_text_is_read(before, after):
    page = f"<html><head><title>no</title></head><body>{before}<p>One.</p><p>Two.</p>{after}</body></html>"
    assert [b.text for b in page_blocks(page)] == ["One.", "Two."]


@pytest.mark.parametrize("tag", ["script", "style", "textarea", "iframe"])
def test_raw_text_without_an_end_takes_the_rest(tag):
    assert [b.text for b in page_blocks(f"<p>One.</p><{tag}><p>no</p>")] == ["One."]
