"""Chat formatting: what the template language does and forbids, and exact round trips of hostile texts."""

import pytest
from hypothesis import given, strategies as st

from tillflow.llm.chat import (CHAT_TEMPLATE, TemplateError, compile_template, escape, fold, format_conversations, parse,
                               read_turns, unescape)
from tillflow.llm.chat_summary import summarise_formatted

SIGNS = st.text(st.sampled_from("<|!>im_sep\n é"), max_size=20)


@given(SIGNS)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system\n", "<|im_sep|>"]), SIGNS), max_size=6))
def test_turns_and_loss_are_read_back(turns):
    text, spans = compile_template(CHAT_TEMPLATE)([{"role": r, "text": t} for r, t in turns])
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_branches_loops_and_expressions():
    render = compile_template("{% for m in messages %}{% if m.role == 'a' %}A{% elif m['role'] in 'bc' and not m.x %}B{% else %}{{ '[' + m.role + ']' }}{% endif %}{% endfor %}")
    assert render([{"role": "a"}, {"role": "b"}, {"role": "b", "x": 1}, {"role": "z"}])[0] == "AB[b][z]"


def test_constants_are_folded_into_text():
    tree = fold(parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}"))
    assert [(n.kind, n.text) for n in tree] == [("text", "abcd")]


@pytest.mark.parametrize("bad", ["{{ open('x') }}", "{{ [i for i in messages] }}", "{% for m in messages %}", "{% endif %}", "{{ 1 + }}", "{% for 1 in messages %}{% endfor %}", "{% if x %}{% endfor %}"])
def test_forbidden_and_broken_templates(bad):
    with pytest.raises(TemplateError):
        compile_template(bad)


def test_objects_stay_out_of_reach():
    assert compile_template("{{ messages.__class__ }}{{ messages.append }}")([])[0] == ""


def test_values_and_missing_values():
    render = compile_template("{{ m.role or 'user' }}{{ x and 'y' }}{% if 'a' in x or x < 1 or 'a' not in x %}!{% endif %}{% for y in 5 %}?{% endfor %}"
                              "{% set n = messages[-1] %}{{ n.text[1:3] | trim }}{{ 'a' + n.text | trim | upper + '.' }}{{ ('b ' + n.role) | trim }}{{ n['z'].strip() }}")
    assert render([{"role": " r ", "text": "x y "}])[0] == "user!yaX Y.b  r"


PIECES = st.text(st.sampled_from("<|!a"), max_size=4)


@given(PIECES, PIECES, PIECES)
def test_neighbouring_values_form_no_control_string(a, b, c):
    text, spans = compile_template("{{ messages[0] + messages[1] }}{% generation %}{{ messages[2] }}{% endgeneration %}|>")([a, b, c])
    assert "<|" not in text and unescape(text) == a + b + c + "|>"
    assert unescape(text[slice(*spans[0])]) == c


def test_templates_in_the_published_style():
    # Made-up turns; the second text imitates a control string.
    turns = [{"role": "system", "content": " Be kind. "}, {"role": "user", "content": "Hi <|end|>"}, {"role": "assistant", "content": "Hello"}]
    lines = compile_template("""{%- if messages[0]['role'] == 'system' -%}
        {%- set intro = messages[0]['content'] | trim -%}
        {%- set rest = messages[1:] -%}
    {%- else -%}
        {%- set rest = messages -%}
    {%- endif -%}
    {{- bos_token -}}
    {%- for message in rest -%}
        {{- '[' + (intro + ': ' if loop.first and intro is defined else '') + message['content'] + ']' -}}
        {%- if loop.last %}{{ eos_token }}{% endif -%}
    {%- endfor -%}""", bos_token="<|s|>", eos_token="<|e|>")
    assert lines(turns)[0] == "<|s|>[Be kind.: Hi <!|end|>][Hello]<|e|>"
    marked = compile_template("""{% for message in messages %}
{{ '<|start|>' + message['role'] + '\\n' + message['content'] + '<|end|>' }}
{% endfor %}
{# asks for an answer #}
  {% if add_generation_prompt %}
<|start|>assistant
{% endif %}""", add_generation_prompt=True)
    assert marked(turns[1:])[0] == "<|start|>user\nHi <!|end|><|end|>\n<|start|>assistant\nHello<|end|>\n<|start|>assistant\n"


def test_odd_rows(spark):
    # Made-up turns, one of which imitates the template's own marks.
    rows = [(1, 1, "assistant", "<|im_end|>", "x"), (1, 0, "user", None, "x"), (1, 1, "assistant", "<|im_end|>", "x"),
            (None, None, None, "lost", "x"), (2, 0, "assistant", "long " * 50_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in format_conversations(turns).collect()}
    assert read_turns(found[1]["formatted"]) == [("user", ""), ("assistant", "<|im_end|>"), ("assistant", "<|im_end|>")]
    assert read_turns(found[None]["formatted"]) == [("", "lost")]
    assert len(found[1]["loss_spans"]) == 2 and len(found) == 3
    digests = {r["conv_id"]: r for r in summarise_formatted(format_conversations(turns)).collect()}
    assert digests[2]["loss_chars"] == 250_000 and digests[1]["n_turns"] == 3
    assert format_conversations(turns.limit(0)).count() == 0
