"""Conversations rendered by a small template language, with marks for what a model learns.

A template is parsed into a syntax tree, constant parts are folded, and the tree becomes
nested Python closures that write a conversation's text. It can read the turns and compare
and join strings, nothing else: no calls, no attributes beyond ``role`` and ``text``, no code.
Statements: ``{% for turn in turns %}``, ``{% if %} {% elif %} {% else %}``, ``{% end %}`` and
``{% learn %} ... {% end %}`` around what the loss covers. Expressions: ``{{ turn.text | escape }}``,
string literals, ``~`` (join), ``==``, ``!=``, ``and``, ``or``, ``not``, parentheses.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every turn as ``### role:`` line, text and end mark; the text of assistant turns is learned.
TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape }}: {% if turn.role == 'assistant' %}"
    "{% learn %}{{ turn.text | escape }}{% end %}{% else %}{{ turn.text | escape }}{% end %}</turn>\n{% end %}"
)
#: What the template writes around texts; a backslash before the first character hides it in a text.
CONTROLS = ("### ", "</turn>", ": ")
_HIDDEN = re.compile(r"\\|#|<|:")
_SHOWN = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*)</turn>\n", re.S)

_PIECES = re.compile(r"(\{%.*?%\}|\{\{.*?\}\})", re.S)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|([A-Za-z_][\w.]*)|(==|!=|[~|()]))")

Write = Callable[[dict, list], None]


def escape(text: str) -> str:
    """The text with a backslash before each character that could begin a control string."""
    return _HIDDEN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _SHOWN.sub(r"\1", text)


class _Expression:
    """Parses one expression to a tree of tuples; ``("text", value)`` is a constant."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise ValueError(f"unexpected {source[at:at + 10]!r} in template expression {source!r}")
            self.tokens.append(found[0].strip())
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and (not wanted or self.tokens[self.at] in wanted):
            self.at += 1
            return self.tokens[self.at - 1]
        return None

    def parse(self) -> tuple:
        tree = self.either()
        if self.at < len(self.tokens):
            raise ValueError(f"unexpected {self.tokens[self.at]!r} in template expression")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = fold(("or", tree, self.both()))
        return tree

    def both(self) -> tuple:
        tree = self.compared()
        while self.take("and"):
            tree = fold(("and", tree, self.compared()))
        return tree

    def compared(self) -> tuple:
        if self.take("not"):
            return fold(("not", self.compared()))
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = fold((sign, tree, self.joined()))
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("~"):
            tree = fold(("~", tree, self.filtered()))
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.take("|"):
            name = self.take() or ""
            if name not in FILTERS:
                raise ValueError(f"unknown template filter {name!r}")
            tree = fold((name, tree))
        return tree

    def value(self) -> tuple:
        token = self.take()
        if token == "(":
            tree = self.either()
            if not self.take(")"):
                raise ValueError("a template expression lacks a closing parenthesis")
            return tree
        if token and token[0] == "'":
            return "text", unescape(token[1:-1])
        if token and re.fullmatch(r"[A-Za-z_]\w*\.(role|text)", token):
            return "field", *token.split(".")
        raise ValueError(f"unexpected {token!r} in template expression")


FILTERS = {"escape": escape, "trim": str.strip, "lower": str.lower}
JOINS = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: a + b,
    "not": lambda a: not a,
    **FILTERS,
}


def fold(tree: tuple) -> tuple:
    """A constant where all parts of an expression are constants."""
    if all(part[0] == "text" for part in tree[1:]):
        return "text", JOINS[tree[0]](*(part[1] for part in tree[1:]))
    return tree


def value_of(tree: tuple) -> Callable[[dict], object]:
    """The closure that computes an expression from the names in scope."""
    if tree[0] == "text":
        return lambda names, value=tree[1]: value
    if tree[0] == "field":
        return lambda names, name=tree[1], field=tree[2]: names[name][field]
    act, parts = JOINS[tree[0]], [value_of(part) for part in tree[1:]]
    if len(parts) == 1:
        return lambda names, one=parts[0]: act(one(names))
    return lambda names, a=parts[0], b=parts[1]: act(a(names), b(names))


#: What marks in a template's output where the loss begins and ends; no written value is one of them.
LEARN, SKIP = object(), object()


def parse_template(source: str) -> list[tuple]:
    """The syntax tree: ``write``, ``for``, ``if`` and ``learn`` nodes, neighbouring constants joined."""
    pieces = iter(_PIECES.split(source))

    def block(scope: frozenset[str], inner: bool) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def add(tree: tuple) -> None:
            if tree[0] == "text" and nodes and nodes[-1][0] == "write" and nodes[-1][1][0] == "text":
                nodes[-1] = "write", ("text", nodes[-1][1][1] + str(tree[1]))
            elif tree != ("text", ""):
                nodes.append(("write", tree))

        for piece in pieces:
            if piece.startswith("{{"):
                add(checked(_Expression(piece[2:-2]).parse(), scope))
            elif not piece.startswith("{%"):
                add(("text", piece))
            elif (words := piece[2:-2].split(None, 1))[0] in ("end", "else", "elif"):
                if not inner:
                    raise ValueError(f"{piece} without a start")
                return nodes, piece[2:-2].strip()
            elif words[0] == "for":
                named = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+turns\s*", words[1])
                if not named:
                    raise ValueError(f"{piece} must loop over turns")
                body, stop = block(scope | {named[1]}, True)
                ended(stop)
                nodes.append(("for", named[1], body))
            elif words[0] == "learn":
                body, stop = block(scope, True)
                ended(stop)
                nodes.append(("learn", body))
            elif words[0] == "if":
                nodes.extend(choice(words[1], scope))
            else:
                raise ValueError(f"unknown template statement {piece}")
        if inner:
            raise ValueError("a template statement has no {% end %}")
        return nodes, ""

    def choice(test: str, scope: frozenset[str]) -> list[tuple]:
        tree = checked(_Expression(test).parse(), scope)
        yes, stop = block(scope, True)
        no: list[tuple] = []
        if stop.startswith("elif"):
            no = choice(stop[4:], scope)
        elif stop == "else":
            no, stop = block(scope, True)
            ended(stop)
        if tree[0] == "text":
            return yes if tree[1] else no
        return [("if", tree, yes, no)]

    return block(frozenset(), False)[0]


def ended(stop: str) -> None:
    if stop != "end":
        raise ValueError(f"{{% {stop} %}} where {{% end %}} is due")


def checked(tree: tuple, scope: frozenset[str]) -> tuple:
    if tree[0] == "field" and tree[1] not in scope:
        raise ValueError(f"unknown name {tree[1]!r} in template")
    if tree[0] not in ("field", "text"):
        for part in tree[1:]:
            checked(part, scope)
    return tree


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function that renders turns (dicts with ``role`` and ``text``).

    It returns the text and the spans (first character, end) that the loss covers. A ``learn``
    block within another one adds nothing to it. A written truth value is True or False.
    """

    def closure(nodes: list[tuple]) -> Write:
        steps = [step(node) for node in nodes]

        def run(names: dict, out: list) -> None:
            for act in steps:
                act(names, out)

        return steps[0] if len(steps) == 1 else run

    def step(node: tuple) -> Write:
        if node[0] == "write":
            value = value_of(node[1])
            return lambda names, out: out.append(str(value(names)))
        if node[0] == "for":
            name, body = node[1], closure(node[2])

            def loop(names: dict, out: list) -> None:
                for turn in names["turns"]:
                    body({**names, name: turn}, out)

            return loop
        if node[0] == "if":
            test, yes, no = value_of(node[1]), closure(node[2]), closure(node[3])
            return lambda names, out: (yes if test(names) else no)(names, out)
        body = closure(node[1])

        def learn(names: dict, out: list) -> None:
            out.append(LEARN)
            body(names, out)
            out.append(SKIP)

        return learn

    write = closure(parse_template(source))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out: list = []
        write({"turns": turns}, out)
        texts, spans, at, within = [], [], 0, 0
        for piece in out:
            if piece is LEARN:
                within += 1
                if within == 1:
                    spans.append((at, at))
            elif piece is SKIP:
                within -= 1
                if not within:
                    spans[-1] = spans[-1][0], at
            else:
                texts.append(piece)
                at += len(piece)
        return "".join(texts), spans

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in what TEMPLATE wrote."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError("this is not a conversation as the template writes it")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` (first character, end) of every conversation.

    Turns are taken in the order of ``turn``, nulls first; rows that share a number stay both,
    ordered by role and text. A null role or text is empty. Rows with a null conv_id make one
    conversation of their own. One conversation is one output row and is formed in one task.
    """
    compile_template(template)  # a wrong template fails here, not in a task
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
        ).alias("part"),
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("turns"))
    span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            made = [render(turns) for turns in batch.column(1).to_pylist()]
            spans = [[{"first": a, "end": b} for a, b in loss] for _, loss in made]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in made], pa.string()), pa.array(spans, span)],
                ["conv_id", "formatted", "loss"],
            )

    return grouped.mapInArrow(run, "conv_id long, formatted string, loss array<struct<first:long,end:long>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line end, text and line end of
    each turn), ``loss_chars`` and ``loss_sha256`` (all text that the loss covers, unescaped) and
    ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescape(text[span["first"] : span["end"]]) for span in loss)
                rows.append((len(turns), sha256(said), len(learned), sha256(learned), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
