"""Conversations as training texts, written by a template.

A template is text with ``{{ expression }}`` and the blocks ``{% for name in list %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}``, each block ended by ``{% end... %}``. What stands
inside a generation block is what a model should learn to write. Expressions are those of Python, without
calls: constants, names, fields (``turn.role``), items, comparisons, ``and``, ``or``, ``not``, ``+``, ``a if b else c``
and the filters ``| escape`` and ``| trim``. A template can read nothing but the values given to it.

It is parsed into a syntax tree, whose constant parts are computed once, and then becomes nested
Python functions that write a conversation and note where generated text begins and ends.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
"""Strings that steer a model: those of TEMPLATE and usual ones of other templates."""

TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}")

TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
"""A turn as TEMPLATE writes it."""

FORMATTED = "conv_id long, formatted string, generated array<struct<start: long, end: long>>"


class Escape:
    """Takes control strings out of a text by a backslash after their first character, and puts them back.

    A control string that already has backslashes there gets one more, so every text can be restored.
    """

    def __init__(self, controls: Iterable[str] = CONTROLS):
        rests: dict[str, list[str]] = {}
        for control in controls:
            rests.setdefault(control[:1], []).append(control[1:])
        if any(not rest or "\\" in first + rest or set(rest) & rests.keys() for first, some in rests.items() for rest in some):
            raise ValueError("control strings need two characters, no backslash, and no character that starts one of them further on")
        ways = [(re.escape(first), "|".join(map(re.escape, some))) for first, some in rests.items()]
        self.plain = re.compile("|".join(rf"{first}(?=\\*(?:{some}))" for first, some in ways) or r"(?!)")
        self.escaped = re.compile("|".join(rf"{first}\\(?=\\*(?:{some}))" for first, some in ways) or r"(?!)")

    def __call__(self, text: str) -> str:
        return self.plain.sub(lambda found: found[0] + "\\", text)

    def undo(self, text: str) -> str:
        return self.escaped.sub(lambda found: found[0][:-1], text)


class Written:
    """A text in the making and the places of its generated parts, in characters."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Value = Callable[[dict], object]
Writer = Callable[[Written, dict], None]


class Fixed(NamedTuple):
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, scope: dict) -> object:
        return self.value


def folded(compute: Callable[..., object], *parts: Value) -> Value:
    """``compute`` over the values of ``parts``; computed at once if all of them are known."""
    if all(isinstance(p, Fixed) for p in parts):
        return Fixed(compute(*(p.value for p in parts)))
    return lambda scope: compute(*(p(scope) for p in parts))


COMPARISONS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


def expression(node: ast.expr, filters: dict[str, Callable[[str], str]]) -> Value:
    """The function that computes a parsed expression from the values in scope."""
    of = lambda inner: expression(inner, filters)
    match node:
        case ast.Constant(value=str() | int() | None as value):
            return Fixed(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=value, attr=field):
            return folded(lambda v: dict.__getitem__(v, field), of(value))
        case ast.Subscript(value=value, slice=ast.expr() as item):
            return folded(lambda v, i: v[i], of(value), of(item))
        case ast.Compare(left=left, ops=[sign], comparators=[right]) if type(sign) in COMPARISONS:
            return folded(COMPARISONS[type(sign)], of(left), of(right))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return folded(operator.not_, of(value))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return folded(operator.add, of(left), of(right))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return folded(lambda v: filters[name](str(v)), of(left))
        case ast.IfExp(test=test, body=body, orelse=other):
            return choice(of(test), of(body), of(other))
        case ast.BoolOp(op=sign, values=[first, *rest]):
            value = of(first)
            for inner in rest:
                value = choice(value, of(inner), value) if isinstance(sign, ast.And) else choice(value, value, of(inner))
            return value
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def choice(test: Value, then: Value, other: Value) -> Value:
    if isinstance(test, Fixed):
        return then if test.value else other
    return lambda scope: then(scope) if test(scope) else other(scope)


# The syntax tree: a list of these.
class Text(NamedTuple):
    text: str


class Show(NamedTuple):
    value: Value


class Loop(NamedTuple):
    name: str
    items: Value
    body: list


class If(NamedTuple):
    test: Value
    then: list
    other: list


class Generation(NamedTuple):
    body: list


TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)


class Parser:
    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.tokens = TAG.split(source)
        self.filters = filters
        self.at = 0

    def value(self, source: str) -> Value:
        return expression(ast.parse(source.strip(), mode="eval").body, self.filters)

    def block(self, *ends: str) -> tuple[list, str]:
        """Nodes up to a tag that starts with one of ``ends``, and that tag ('' at the template's end)."""
        nodes: list = []
        while self.at < len(self.tokens):
            token = self.tokens[self.at]
            self.at += 1
            if token.startswith("{{"):
                nodes.append(Show(self.value(token[2:-2])))
            elif not token.startswith("{%"):
                nodes.append(Text(token))
            else:
                tag = token[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return nodes, tag
                nodes.append(self.tag(word, rest))
        if ends:
            raise ValueError(f"the template ends before {' or '.join(ends)}")
        return nodes, ""

    def tag(self, word: str, rest: str):
        if word == "for":
            name, _, items = rest.partition(" in ")
            if name.strip().isidentifier():
                return Loop(name.strip(), self.value(items), self.block("endfor")[0])
        if word in ("if", "elif"):
            then, end = self.block("elif", "else", "endif")
            if end.startswith("elif"):
                return If(self.value(rest), then, [self.tag("elif", end[4:])])
            return If(self.value(rest), then, self.block("endif")[0] if end == "else" else [])
        if word == "generation":
            return Generation(self.block("endgeneration")[0])
        raise ValueError(f"unknown template tag: {word} {rest}")


def fold(nodes: list) -> list:
    """The same tree with constant values written out, decided branches chosen and neighbouring texts joined."""
    out: list = []
    for node in nodes:
        match node:
            case Show(Fixed(value)):
                new = [Text(str(value))]
            case If(Fixed(value), then, other):
                new = fold(then if value else other)
            case If(test, then, other):
                new = [If(test, fold(then), fold(other))]
            case Loop(name, items, body):
                new = [Loop(name, items, fold(body))]
            case Generation(body):
                new = [Generation(fold(body))]
            case _:
                new = [node]
        for one in new:
            if isinstance(one, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].text + one.text)
            elif one != Text(""):
                out.append(one)
    return out


def writer(nodes: list) -> Writer:
    """One function that writes all ``nodes``."""
    steps = [write_node(node) for node in nodes]

    def write(out: Written, scope: dict) -> None:
        for step in steps:
            step(out, scope)

    return steps[0] if len(steps) == 1 else write


def write_node(node) -> Writer:
    match node:
        case Text(text):
            return lambda out, scope: out.add(text)
        case Show(value):
            return lambda out, scope: out.add(str(value(scope)))
        case If(test, then, other):
            yes, no = writer(then), writer(other)
            return lambda out, scope: yes(out, scope) if test(scope) else no(out, scope)
        case Generation(body):
            inner = writer(body)

            def generate(out: Written, scope: dict) -> None:
                start = out.length
                inner(out, scope)
                out.generated.append((start, out.length))

            return generate
        case Loop(name, items, body):
            inner = writer(body)

            def repeat(out: Written, scope: dict) -> None:
                for item in items(scope):
                    inner(out, {**scope, name: item})

            return repeat


def compile_template(source: str, controls: Iterable[str] = CONTROLS) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from values by name to the text and its generated parts as (start, end) in characters."""
    nodes, _ = Parser(source, {"escape": Escape(controls), "trim": str.strip}).block()
    write = writer(fold(nodes))

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Written()
        write(out, values)
        return "".join(out.parts), out.generated

    return render


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """One row per conv_id (null is one, too): the formatted text and the places of its generated parts.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The template sees them as the list
    ``turns`` by turn, null first; rows with equal turns follow by role and text, and repeated rows stay. Null
    roles and texts count as empty. A conversation becomes one text, so it must fit into one row.
    """
    compile_template(template, controls)  # Faults show before any job starts.

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [render({"turns": c}) for c in batch["turns"].to_pylist()]
            places = [[{"start": a, "end": b} for a, b in generated] for _, generated in done]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([t for t, _ in done], pa.string()), pa.array(places, kind)],
                names=["conv_id", "formatted", "generated"])

    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(rows, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader finds in texts written with TEMPLATE: proof that turns and generated parts survive.

    One row per conversation: conv_id, n_turns, turns_sha256 (over role, line break, text, line break of each
    turn), loss_chars and loss_sha256 (the generated parts without escapes, put together) and formatted_chars.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        undo = Escape().undo
        for batch in batches:
            found = []
            for text, places in zip(batch["formatted"].to_pylist(), batch["generated"].to_pylist()):
                turns = [f"{undo(role)}\n{undo(said)}\n" for role, said in TURN.findall(text)]
                loss = "".join(undo(text[p["start"] : p["end"]]) for p in places)
                found.append((len(turns), hashlib.sha256("".join(turns).encode()).hexdigest(), len(loss),
                              hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(
        rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
