"""Convert lists that the legacy loader stored as Python repr strings to JSON.

No built-in parser handles this format: strings are single- or double-quoted depending on their
content, use Python escape sequences, and may themselves contain the words None, True and False.
"""

import ast
import json
import re

_LITERAL_TOKEN = re.compile(
    r"""'(?:[^'\\]+|\\.)*+'|"(?:[^"\\]+|\\.)*+"|(?<![0-9.])[A-Za-z]+|['"]"""
)
_PYTHON_TO_JSON_LITERALS = {"None": "null", "True": "true", "False": "false"}


def to_json(printed: str | None) -> tuple[str, int, int] | None:
    """Convert a list repr to equivalent JSON.

    Return the JSON text, the number of object entries and the total UTF-8 byte length of their
    string values, or None if the input is not a list repr.
    """
    try:
        json_text = _LITERAL_TOKEN.sub(_token_to_json, printed or "")
        elements = json.loads(json_text, parse_int=float)
    except (KeyError, RecursionError, SyntaxError, ValueError):
        return None
    if not isinstance(elements, list):
        return None
    entries = [element for element in elements if isinstance(element, dict)]
    joined_values = "".join(
        value for entry in entries for value in entry.values() if isinstance(value, str)
    )
    return json_text, len(entries), len(joined_values.encode(errors="surrogatepass"))


def _token_to_json(token: re.Match) -> str:
    text = token[0]
    if len(text) < 2 or text[0] not in "'\"":
        return _PYTHON_TO_JSON_LITERALS[text]
    content = text[1:-1]
    return (
        json.dumps(ast.literal_eval(text))
        if "\\" in content or '"' in content
        else f'"{content}"'
    )
