"""The entries of the bronze columns that hold a JSON array as text, read with built-in expressions."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# No stored text can know this name, so none can close the envelope that it is parsed in.
_SENTINEL = secrets.token_hex(8)

# The opening quote of an element that is a string, but whose text begins like an object.
_STRING_LIKE_OBJECT = r'([\[,]\s*")(?=\{|\\u007[bB])'


def parse_object_array(column: str, members: Sequence[str]) -> Column:
    """The object elements of a list column, as structs of the given text members.

    Text that is not a valid JSON array has no entries. Only a list that also holds other elements
    than objects takes the slower path that looks at them one by one.
    """
    entry_type = "struct<" + ",".join(f"{member}:string" for member in members) + ">"
    one_by_one = F.transform(
        _parse_strict(
            F.regexp_replace(column, _STRING_LIKE_OBJECT, "$1 "), "array<string>"
        ),
        lambda element: F.when(
            element.startswith("{"), F.from_json(element, entry_type)
        ),
    )
    entries = F.coalesce(
        _parse_strict(F.col(column), f"array<{entry_type}>"), one_by_one
    )
    return F.when(F.col(column).contains("{"), F.array_compact(entries))


def _parse_strict(text: Column, data_type: str) -> Column:
    """The value of ``text`` if it is exactly one strict JSON value of that type, else null.

    ``from_json`` ignores whatever follows the first value. So the text is parsed inside an envelope,
    which comes out intact only if nothing does.
    """
    envelope = F.concat(
        F.lit('{"envelope":{"value":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )
    parsed = F.from_json(
        envelope,
        f"envelope map<string,array<{data_type}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        values = result["envelope"]["value"]
        intact = F.map_keys(result["envelope"]) == F.lit(["value", _SENTINEL])
        return F.when(
            result["error"].isNull() & intact & (F.size(values) == 1), F.get(values, 0)
        )

    # Passing the result through a lambda parses the text once, however often it is looked at.
    return F.transform(F.array(parsed), unwrap)[0]
