"""Chat formatting by compiled templates.

A template is literal text with ``{{ expression }}``, ``{% for x in list %}``, ``{% if %} .. {% elif %} .. {% else %}``,
``{% set x = expression %}`` and ``{% generation %} .. {% endgeneration %}``, which marks what a model learns to
write. ``-`` inside a tag trims the white space beside it; a line break after a ``{% %}`` tag and blanks before one on
its own line never count. Templates come from untrusted model repositories, so expressions may only read fields and
slices, compare, join, choose and apply a few text filters: no other calls, no attributes of Python objects. A template
is parsed into a tree, constants are folded, and the tree becomes nested Python closures that append to a list.

Text that a template writes itself is trusted. Text from conversations is not: where it would form a control string
``<|``, alone or with what stands beside it, the string is broken up reversibly.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns between control strings; the loss covers what the assistant says and nothing else.
CHAT_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text }}{% endgeneration %}{% else %}{{ m.text }}{% endif %}"
    "<|im_end|>{% endfor %}"
)
TAG = re.compile(r"\{(?:\{(-?)(.*?)(-?)\}|%(-?)\s*(\w+)(.*?)(-?)%|#(-?).*?(-?)#)\}", re.S)
STRING_OR_BAR = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|\|", re.S)
FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
           ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
#: Filters, also callable as methods without arguments.
FILTERS = {"trim": str.strip, "strip": str.strip, "lstrip": str.lstrip, "rstrip": str.rstrip, "upper": str.upper, "lower": str.lower,
           "capitalize": str.capitalize, "title": str.title}
NAMED = {"true": True, "false": False, "none": None}
#: What may follow ``is``.
KINDS = {"defined": lambda v: v is not None, "undefined": lambda v: v is None, "none": lambda v: v is None,
         "string": lambda v: isinstance(v, str), "mapping": lambda v: isinstance(v, dict), "true": lambda v: v is True, "false": lambda v: v is False}


class TemplateError(ValueError):
    """A template that does not parse or uses what the sandbox forbids."""


def escape(text: str) -> str:
    """Break up control strings in a text, so that ``<|`` never appears; ``unescape`` gives the text back."""
    return re.sub(r"<(!*)\|", r"<!\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<!(!*)\|", r"<\1|", text)


class Joined(str):
    """A text that remembers which of its pieces the template wrote."""

    pieces: list[tuple[str, bool]]


def joined(*values: object) -> Joined:
    pieces = [p for v in values for p in (v.pieces if isinstance(v, Joined) else [(_text(v), False)])]
    text = Joined("".join(t for t, _ in pieces))
    text.pieces = pieces
    return text


def trusted(text: str) -> Joined:
    """A text that the template, not a conversation, has written."""
    out = Joined(text)
    out.pieces = [(text, True)]
    return out


@dataclass
class Output:
    """Rendered pieces, and where generated text starts and ends in characters."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    open_spans: list[int] = field(default_factory=list)
    half: bool = False  # whether a control string may have begun at the end, and whether a conversation wrote part of it
    half_foreign: bool = False

    def add(self, text: str, ours: bool = True) -> None:
        if not text:
            return
        if self.half and (self.half_foreign or not ours) and text.lstrip("!").startswith("|"):
            self.open_spans = [s + (s == self.length) for s in self.open_spans]
            self.pieces.append("!")
            self.length += 1
        rest = text.rstrip("!")
        self.half_foreign = not ours or not rest and self.half_foreign
        self.half = rest.endswith("<") or not rest and self.half
        text = text if ours else escape(text)
        self.pieces.append(text)
        self.length += len(text)


@dataclass
class Node:
    """A part of the template tree: ``text``, ``value``, ``set``, ``if``, ``for`` or ``generation``."""

    kind: str
    text: str = ""
    value: ast.expr | None = None
    body: list[Node] = field(default_factory=list)
    other: list[Node] = field(default_factory=list)


def _expression(source: str) -> ast.expr:
    # A filter binds tighter than ``+``, as ``@`` does in Python.
    bound = STRING_OR_BAR.sub(lambda m: "@" if m[0] == "|" else m[0], source.strip())
    try:
        return ast.parse(f"({bound})", mode="eval").body
    except (SyntaxError, ValueError, RecursionError) as e:
        raise TemplateError(f"cannot read the expression {source.strip()!r}") from e


def _between(text: str, after: tuple[str, bool], before: tuple[str, bool], first: bool) -> str:
    """Literal text between two tags, each given as its trimming mark and whether it is a ``{% %}`` tag."""
    if after[0]:
        text = text.lstrip()
    elif after[1]:
        text = text.removeprefix("\n")
    if before[0]:
        return text.rstrip()
    line = text.rstrip(" \t")
    return line if before[1] and (line.endswith("\n") or first and not line) else text


def parse(template: str) -> list[Node]:
    """The tree of a template."""
    root: list[Node] = []
    stack: list[tuple[str, list[Node], Node | None]] = [("", root, None)]
    at, after = 0, ("", False)
    for tag in TAG.finditer(template):
        here = stack[-1][1]
        value_left, shown, value_right, left, word, rest, right, note_left, note_right = tag.groups()
        text = template[at: tag.start()]
        if text := _between(text, after, (value_left or left or note_left, shown is None), first=at == 0 or after[1] and text.startswith("\n")):
            here.append(Node("text", text))
        at, after = tag.end(), (value_right or right or note_right, shown is None)
        if shown is not None:
            here.append(Node("value", value=_expression(shown)))
        elif word is None:
            continue
        elif word == "set":
            name, sign, value = rest.partition("=")
            if not sign or not name.strip().isidentifier():
                raise TemplateError(f"cannot read the assignment {rest.strip()!r}")
            here.append(Node("set", name.strip(), _expression(value)))
        elif word in ("if", "generation"):
            here.append(Node(word, value=_expression(rest) if word == "if" else None))
            stack.append((word, here[-1].body, here[-1]))
        elif word == "for":
            loop = re.fullmatch(r"\s*([A-Za-z]\w*)\s+in\s+(.+?)\s*", rest, re.S)
            if not loop:
                raise TemplateError(f"cannot read the loop {rest.strip()!r}")
            here.append(Node("for", loop[1], _expression(loop[2])))
            stack.append((word, here[-1].body, here[-1]))
        elif word in ("elif", "else") and stack[-1][0] == "if":
            node = stack.pop()[2]
            branch = node.other
            if word == "elif":
                branch.append(Node("if", value=_expression(rest)))
                node, branch = branch[0], branch[0].body
            stack.append(("if" if word == "elif" else "else", branch, node))
        elif word in ("endif", "endfor", "endgeneration") and stack[-1][0] in ((word[3:], "else") if word == "endif" else (word[3:],)):
            stack.pop()
        else:
            raise TemplateError(f"unexpected {word!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]!r} is never closed")
    if text := _between(template[at:], after, ("", False), first=False):
        root.append(Node("text", text))
    return root


def _item(of: object, key: object) -> object:
    """A field, an element or a slice; None where there is none."""
    if isinstance(of, dict):
        return of.get(key) if isinstance(key, (str, int)) else None
    if isinstance(of, (list, str)):
        if isinstance(key, slice):
            return of[key] if all(x is None or isinstance(x, int) for x in (key.start, key.stop, key.step)) and key.step != 0 else None
        return of[key] if isinstance(key, int) and -len(of) <= key < len(of) else None
    return None


def _compared(test: Callable[[object, object], bool], a: object, b: object) -> bool:
    try:
        return test(a, b)
    except TypeError:  # a missing value holds nothing and has no order
        return test is COMPARE[ast.NotIn]


def _filtered(change: Callable[[str], str], value: object) -> object:
    if not isinstance(value, str):
        return value
    ours = isinstance(value, Joined) and all(mine for _, mine in value.pieces)
    return trusted(change(value)) if ours else change(value)


def _added(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else joined(a, b)


def _chosen(parts: list[Callable[[dict], object]], names: dict, until: bool) -> object:
    """The first value that is as true as ``until``, else the last."""
    value = None
    for part in parts:
        value = part(names)
        if bool(value) is until:
            break
    return value


def evaluator(node: ast.expr) -> tuple[Callable[[dict], object], bool]:
    """A closure that evaluates an expression over the template's variables, and whether it is constant."""
    if isinstance(node, ast.Constant):
        value = trusted(node.value) if isinstance(node.value, str) else node.value
        return lambda names: value, True
    if isinstance(node, ast.Name):
        name = node.id
        return (lambda names: NAMED[name], True) if name in NAMED else (lambda names: names.get(name), False)
    if isinstance(node, ast.Slice):
        (start, a), (stop, b), (step, c) = (evaluator(n or ast.Constant(None)) for n in (node.lower, node.upper, node.step))
        return _fold(lambda names: slice(start(names), stop(names), step(names)), a and b and c)
    if isinstance(node, (ast.Attribute, ast.Subscript)):
        key, key_fixed = (lambda names: node.attr, True) if isinstance(node, ast.Attribute) else evaluator(node.slice)
        owner, fixed = evaluator(node.value)
        return _fold(lambda names: _item(owner(names), key(names)), fixed and key_fixed)
    if isinstance(node, ast.Compare) and len(node.ops) == 1 and isinstance(node.ops[0], (ast.Is, ast.IsNot)):
        kind = node.comparators[0]
        name = kind.id if isinstance(kind, ast.Name) else str(kind.value).lower() if isinstance(kind, ast.Constant) else ""
        if name not in KINDS:
            raise TemplateError(f"'is' knows only {', '.join(KINDS)}")
        (value, fixed), wanted = evaluator(node.left), isinstance(node.ops[0], ast.Is)
        return _fold(lambda names: KINDS[name](value(names)) is wanted, fixed)
    if isinstance(node, ast.Compare) and all(type(o) in COMPARE for o in node.ops):
        parts = [evaluator(n) for n in (node.left, *node.comparators)]
        tests = [COMPARE[type(o)] for o in node.ops]
        return _fold(lambda names: all(_compared(t, a[0](names), b[0](names)) for t, a, b in zip(tests, parts, parts[1:])), all(p[1] for p in parts))
    if isinstance(node, ast.BoolOp):
        parts, until = [evaluator(n) for n in node.values], isinstance(node.op, ast.Or)
        return _fold(lambda names: _chosen([p[0] for p in parts], names, until), all(p[1] for p in parts))
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.Not, ast.USub)):
        inner, fixed = evaluator(node.operand)
        if isinstance(node.op, ast.Not):
            return _fold(lambda names: not inner(names), fixed)
        return _fold(lambda names: -v if isinstance(v := inner(names), int) else None, fixed)
    if isinstance(node, ast.BinOp) and isinstance(node.op, ast.Add):
        (left, a), (right, b) = evaluator(node.left), evaluator(node.right)
        return _fold(lambda names: _added(left(names), right(names)), a and b)
    called = isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute) and not node.args and not node.keywords
    if called or isinstance(node, ast.BinOp) and isinstance(node.op, ast.MatMult) and isinstance(node.right, ast.Name):
        of, name = (node.func.value, node.func.attr) if called else (node.left, node.right.id)
        if name not in FILTERS:
            raise TemplateError(f"unknown filter {name!r}")
        value, fixed = evaluator(of)
        return _fold(lambda names: _filtered(FILTERS[name], value(names)), fixed)
    if isinstance(node, ast.IfExp):
        (test, a), (yes, b), (no, c) = map(evaluator, (node.test, node.body, node.orelse))
        return _fold(lambda names: yes(names) if test(names) else no(names), a and b and c)
    raise TemplateError(f"templates may not use {type(node).__name__}")


def _fold(run: Callable[[dict], object], fixed: bool) -> tuple[Callable[[dict], object], bool]:
    if not fixed:
        return run, False
    value = run({})
    return lambda names: value, True


def _text(value: object) -> str:
    return "" if value is None else str(value)


def fold(nodes: list[Node]) -> list[Node]:
    """The same tree with constant values written out, decided branches chosen and adjacent text joined."""
    out: list[Node] = []
    for node in nodes:
        found = [node]
        if node.kind == "value" and evaluator(node.value)[1]:
            found = [Node("text", _text(evaluator(node.value)[0]({})))]
        elif node.kind == "if" and evaluator(node.value)[1]:
            found = fold(node.body if evaluator(node.value)[0]({}) else node.other)
        elif node.kind in ("if", "for", "generation"):
            found = [Node(node.kind, node.text, node.value, fold(node.body), fold(node.other))]
        for part in found:
            if part.kind == "text" and out and out[-1].kind == "text":
                out[-1] = Node("text", out[-1].text + part.text)
            else:
                out.append(part)
    return out


def _closure(nodes: list[Node]) -> Callable[[dict, Output], None]:
    steps = [_step(n) for n in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return steps[0] if len(steps) == 1 else run


def _step(node: Node) -> Callable[[dict, Output], None]:
    if node.kind == "text":
        text = node.text
        return lambda names, out: out.add(text)
    body = _closure(node.body)
    if node.kind == "generation":
        def generate(names: dict, out: Output) -> None:
            out.open_spans.append(out.length)
            body(names, out)
            out.spans.append((out.open_spans.pop(), out.length))
        return generate
    value = evaluator(node.value)[0]
    if node.kind == "value":
        def show(names: dict, out: Output) -> None:
            shown = value(names)
            for text, ours in shown.pieces if isinstance(shown, Joined) else [(_text(shown), False)]:
                out.add(text, ours)
        return show
    if node.kind == "set":
        return lambda names, out: names.__setitem__(node.text, value(names))
    if node.kind == "if":
        other = _closure(node.other)
        return lambda names, out: (body if value(names) else other)(names, out)

    def loop(names: dict, out: Output) -> None:
        items = value(names)
        items = items if isinstance(items, (list, str)) else ()
        for i, item in enumerate(items):
            place = {"first": i == 0, "last": i == len(items) - 1, "index": i + 1, "index0": i, "length": len(items)}
            body(names | {node.text: item, "loop": place}, out)
    return loop


def compile_template(template: str, **constants: object) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to formatted text and the spans that a model should learn to write.

    ``constants`` are further variables of the template, such as ``bos_token``; their texts count as the template's own.
    """
    run = _closure(fold(parse(template)))
    known = {k: trusted(v) if isinstance(v, str) else v for k, v in constants.items()}

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(known | {"messages": messages}, out)
        return "".join(out.pieces), out.spans

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from what ``CHAT_TEMPLATE`` wrote."""
    turns = []
    for turn in formatted.split("<|im_start|>")[1:]:
        role, _, text = turn.removesuffix("<|im_end|>").partition("<|im_sep|>")
        turns.append((unescape(role), unescape(text)))
    return turns


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", **constants: object) -> DataFrame:
    """Format every conversation: ``conv_id``, ``formatted`` and ``loss_spans`` (start and end, in characters).

    Rows are put in order of their turn, a null turn first; equal turns go by role, then text, and repeated rows are
    repeated turns. A null role or text is empty. Rows with a null id form one conversation. Each task reads
    its turns in order and holds one conversation, which is one training example, at a time. A template finds the text of a
    message as ``text`` and as ``content``, and the ``constants`` under their names.
    """
    compile_template(template, **constants)  # a faulty template fails here, not in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, **constants)
        done, size = [], 0
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            text, spans = render([{"role": r[2] or "", "text": r[3] or "", "content": r[3] or ""} for r in rows])
            done.append({"conv_id": conv, "formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            size += len(text)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(done, FORMATTED)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, FORMATTED)

    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")
