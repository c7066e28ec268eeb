"""Document body parsing, the only Python code that runs once per document.

Spark's built-in JSON functions cannot load the bronze layer losslessly. They ignore text after the first
value, reformat numbers (``12345678.50`` becomes ``1.23456785E7``), return the same text for the string
``"{}"`` and the object ``{}``, and need the nesting depth in advance.

Numbers are never converted here. Their original text is preserved as ``bytes`` to distinguish them
from strings.
"""

import json
import re
from collections.abc import Callable, Iterator, Set

ROOT_KEY = "CITYDATA"

JsonValue = dict | list | str | bytes | bool | None

# A lone surrogate is valid in JSON but not in UTF-8. The first two branches skip escaped backslashes and valid pairs.
_LONE_SURROGATE = re.compile(
    r"\\(?:\\|u[dD][89abAB]\w\w\\u[dD][c-fC-F]|(u[dD][89a-fA-F][0-9a-fA-F]{2}))"
)

_STRUCTURAL_TOKEN = re.compile(r'("(?:[^"\\]+|\\.)*+"|[][{}"]|NaN|Infinity)')

# Decoded text never contains lone surrogates, so these are safe sentinels for the quotes to strip around numbers.
_BEFORE, _AFTER = "\ud800", "\ud801"
_ENCODER = json.JSONEncoder(
    ensure_ascii=False,
    check_circular=False,
    separators=(",", ":"),
    default=lambda number: _BEFORE + number.decode() + _AFTER,
)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode(
    text: str, parse_constant: Callable[[str], JsonValue] = _reject_constant
) -> JsonValue:
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=parse_constant,
    )


def _decode_iteratively(text: str) -> JsonValue:
    """Decode JSON one level at a time to avoid the recursion limit, using NaN as a placeholder for nested values."""
    stack: list[tuple[list[str], list[JsonValue]]] = [([], [])]

    def pop_and_decode() -> JsonValue:
        tokens, children = stack.pop()
        children.reverse()
        return _decode("".join(tokens), lambda _: children.pop())

    for token in _STRUCTURAL_TOKEN.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        elif token in ("NaN", "Infinity", '"') or (
            token in ("]", "}") and len(stack) == 1
        ):
            _reject_constant(token)
        stack[-1][0].append(token)
        if token in ("]", "}"):
            value = pop_and_decode()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(value)
    return pop_and_decode()


def parse_root(body: str) -> dict[str, JsonValue] | None:
    """Return the object under ``ROOT_KEY``, or None if there is none or the body is not strict JSON."""
    sanitized = _LONE_SURROGATE.sub(
        lambda match: "\N{REPLACEMENT CHARACTER}" if match[1] else match[0], body
    )
    try:
        try:
            document = _decode(sanitized)
        except RecursionError:
            document = _decode_iteratively(sanitized)
    except ValueError:
        return None
    root = document.get(ROOT_KEY) if isinstance(document, dict) else None
    return root if isinstance(root, dict) else None


def to_json(value: JsonValue) -> str:
    """Serialize a value as compact JSON, preserving the original number formatting."""
    if isinstance(value, bytes):
        return value.decode()
    try:
        return (
            _ENCODER.encode(value).replace(f'"{_BEFORE}', "").replace(f'{_AFTER}"', "")
        )
    except RecursionError:
        return "".join(_encode_iteratively(value))


def _encode_iteratively(value: JsonValue) -> Iterator[str]:
    stack = [(iter([("", value)]), "")]
    while stack:
        for prefix, child in stack[-1][0]:
            if isinstance(child, list | dict) and child:
                is_list = isinstance(child, list)
                prefixes = [
                    "," * (i > 0) + ("" if is_list else f"{to_json(key)}:")
                    for i, key in enumerate(child)
                ]
                stack.append(
                    (
                        zip(
                            prefixes, child if is_list else child.values(), strict=True
                        ),
                        "]" if is_list else "}",
                    )
                )
                yield prefix + ("[" if is_list else "{")
                break
            yield prefix + to_json(child)
        else:
            yield stack.pop()[1]


def get_json_type(section: JsonValue) -> str:
    if section is None:
        return "null"
    if not section or (isinstance(section, bytes) and float(section) == 0):
        return "empty"
    return {dict: "object", list: "array"}.get(type(section), "scalar")


def extract_records(section: JsonValue) -> list[dict[str, JsonValue]]:
    """Return the objects in an array section, or a non-empty object section as a single record."""
    if isinstance(section, list):
        return [element for element in section if isinstance(element, dict)]
    return [section] if section and isinstance(section, dict) else []


def flatten(record: dict[str, JsonValue]) -> dict[str, str | None]:
    """Flatten a record of any depth to strings keyed by dotted path. Arrays stay JSON; empty objects are omitted."""
    flat = {}
    parent_keys = []
    stack = [iter(record.items())]
    while stack:
        for key, value in stack[-1]:
            if isinstance(value, dict):
                parent_keys.append(key)
                stack.append(iter(value.items()))
                break
            path = ".".join([*parent_keys, key]) if parent_keys else key
            flat[path] = (
                value if isinstance(value, str) or value is None else to_json(value)
            )
        else:
            del stack[-1], parent_keys[-1:]
    return flat


def extract_undeclared_fields(
    flat: dict[str, str | None], declared_paths: Set[str], declared_columns: Set[str]
) -> tuple[dict[str, str | None], dict[str, str]]:
    """Return undeclared fields keyed by column name, and values with a name collision keyed by path.

    A column name is the lowercased path with dots replaced by ``_``. A declared column is never populated
    from another path. Any other name is assigned to the first path, in sort order, with a non-null value.
    """
    columns, collisions = {}, {}
    for path in sorted(flat.keys() - declared_paths):
        name = path.lower().replace(".", "_")
        if name not in declared_columns and columns.get(name) is None:
            columns[name] = flat[path]
        elif flat[path] is not None:
            collisions[path] = flat[path]
    return columns, collisions


def get_defect_reason(section: JsonValue) -> str | None:
    """Return the reason, if any, that all or part of a non-empty section yields no records."""
    if isinstance(section, list):
        return (
            "stray_elements" if len(section) > len(extract_records(section)) else None
        )
    return "scalar_section" if get_json_type(section) == "scalar" else None
