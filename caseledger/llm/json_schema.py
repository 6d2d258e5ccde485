"""JSON Schema validation, compiled to a single Spark SQL expression over a variant."""

import json
from collections.abc import Iterable, Iterator, Mapping

from caseledger.functions.sql import let, literal, literals

# Spark variant type names for each JSON type.
TYPE_NAMES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}

# Each limit keyword maps to (JSON type, measured expression, operator that signals a violation).
_NUMBER = "try_cast({} AS double)"
_LENGTH = "length(try_cast({} AS string))"
_ARRAY_SIZE = "size(try_cast({} AS array<variant>))"
_N_FIELDS = "size(try_cast({} AS map<string, variant>))"
LIMIT_KEYWORDS = {
    "minimum": ("number", _NUMBER, "<"),
    "maximum": ("number", _NUMBER, ">"),
    "exclusiveMinimum": ("number", _NUMBER, "<="),
    "exclusiveMaximum": ("number", _NUMBER, ">="),
    "minLength": ("string", _LENGTH, "<"),
    "maxLength": ("string", _LENGTH, ">"),
    "minItems": ("array", _ARRAY_SIZE, "<"),
    "maxItems": ("array", _ARRAY_SIZE, ">"),
    "minProperties": ("object", _N_FIELDS, "<"),
    "maxProperties": ("object", _N_FIELDS, ">"),
}
VALUE_KEYWORDS = ("type", "enum", "const", "pattern", "uniqueItems")
COMPOSITION_KEYWORDS = ("allOf", "anyOf", "oneOf")
STRUCTURE_KEYWORDS = ("properties", "required", "additionalProperties", "items")
REFERENCE_KEYWORDS = ("$ref", "$defs", "definitions")
ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
)
SUPPORTED_KEYWORDS = frozenset(
    (
        *LIMIT_KEYWORDS,
        *VALUE_KEYWORDS,
        *COMPOSITION_KEYWORDS,
        "not",
        *STRUCTURE_KEYWORDS,
        *REFERENCE_KEYWORDS,
        *ANNOTATION_KEYWORDS,
    )
)

NO_VIOLATIONS = "CAST(array() AS array<string>)"


def schema_violations(schema: Mapping | bool, value: str) -> str:
    """Build an array expression with a ``keyword:path`` entry for each schema violation.

    ``value`` is a SQL expression of type variant. To avoid silently skipping rules, keywords
    outside ``SUPPORTED_KEYWORDS`` raise ``ValueError``, as does an external or recursive ``$ref``.
    """
    return _build_violations(_inline_refs(schema, schema), value)


def _inline_refs(
    schema: Mapping | bool, root: Mapping, ref_stack: tuple[str, ...] = ()
) -> Mapping | bool:
    """Return a copy of the schema with each ``$ref`` target inlined as an extra ``allOf`` entry."""
    if isinstance(schema, bool):
        return schema
    inlined = dict(schema)
    for keyword in inlined.keys() & {"items", "additionalProperties", "not"}:
        inlined[keyword] = _inline_refs(inlined[keyword], root, ref_stack)
    for keyword in inlined.keys() & set(COMPOSITION_KEYWORDS):
        inlined[keyword] = [
            _inline_refs(subschema, root, ref_stack) for subschema in inlined[keyword]
        ]
    if fields := inlined.get("properties"):
        inlined["properties"] = {
            name: _inline_refs(subschema, root, ref_stack)
            for name, subschema in fields.items()
        }
    if (pointer := inlined.pop("$ref", None)) is not None:
        if pointer in ref_stack:
            raise ValueError(f"the schema at {pointer} is recursive")
        target = _inline_refs(
            _resolve_pointer(pointer, root), root, (*ref_stack, pointer)
        )
        inlined["allOf"] = [*inlined.get("allOf", ()), target]
    return inlined


def _resolve_pointer(pointer: str, root: Mapping) -> Mapping | bool:
    node = {"#": root}
    for segment in pointer.split("/"):
        name = segment.replace("~1", "/").replace("~0", "~")
        if not isinstance(node, Mapping) or name not in node:
            raise ValueError(f"{pointer} is not a named part of this schema")
        node = node[name]
    return node


def _build_violations(
    schema: Mapping | bool, value: str, path: str = "'$'", depth: int = 0
) -> str:
    if isinstance(schema, bool):
        return NO_VIOLATIONS if schema else f"array(concat('unexpected:', {path}))"
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    exprs = [
        f"IF({condition}, array(concat('{keyword}:', {path})), array())"
        for keyword, condition in _violation_conditions(schema, value, depth)
    ]
    exprs += [
        _build_violations(subschema, value, path, depth)
        for subschema in schema.get("allOf", ())
    ]
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        exprs.append(
            f"IF({_is_type(value, 'object')}, {_fields(schema, value, path, depth)}, array())"
        )
    if "items" in schema:
        exprs.append(
            f"IF({_is_type(value, 'array')}, {_item_violations(schema, value, path, depth)}, array())"
        )
    return f"concat({', '.join([NO_VIOLATIONS, *exprs])})"


def _is_type(value: str, json_type: str) -> str:
    if json_type == "integer":
        return f"({_is_type(value, 'number')} AND {_NUMBER.format(value)} % 1 = 0)"
    return f"schema_of_variant({value}) RLIKE '^({TYPE_NAMES[json_type]})'"


def _is_in_enum(value: str, choices: Iterable[object]) -> str:
    serialized = (
        f"to_json(parse_json({literal(json.dumps(choice))}))" for choice in choices
    )
    return f"array_contains(array({', '.join([literal(''), *serialized])}), to_json({value}))"


def _violation_conditions(
    schema: Mapping, value: str, depth: int
) -> Iterator[tuple[str, str]]:
    """Yield each keyword that constrains the value itself, with its SQL violation condition."""

    def count_matches(subschemas: Iterable[Mapping | bool]) -> str:
        violations = (
            _build_violations(subschema, value, depth=depth) for subschema in subschemas
        )
        return " + ".join(["0", *(f"int(size({expr}) = 0)" for expr in violations)])

    if json_types := schema.get("type"):
        allowed = [json_types] if isinstance(json_types, str) else json_types
        yield "type", f"NOT ({' OR '.join(_is_type(value, json_type) for json_type in allowed)})"
    if "enum" in schema:
        yield "enum", f"NOT {_is_in_enum(value, schema['enum'])}"
    if "const" in schema:
        yield "const", f"NOT {_is_in_enum(value, [schema['const']])}"
    if "pattern" in schema:
        mismatch = f"try_cast({value} AS string) NOT RLIKE {literal(schema['pattern'])}"
        yield "pattern", f"{_is_type(value, 'string')} AND {mismatch}"
    if schema.get("uniqueItems"):
        items = (
            f"transform(try_cast({value} AS array<variant>), _each -> to_json(_each))"
        )
        has_duplicates = f"size(array_distinct({items})) < {_ARRAY_SIZE.format(value)}"
        yield "uniqueItems", f"{_is_type(value, 'array')} AND {has_duplicates}"
    if "anyOf" in schema:
        yield "anyOf", f"{count_matches(schema['anyOf'])} = 0"
    if "oneOf" in schema:
        yield "oneOf", f"{count_matches(schema['oneOf'])} != 1"
    if "not" in schema:
        yield "not", f"{count_matches([schema['not']])} = 1"
    for keyword, (json_type, template, operator) in LIMIT_KEYWORDS.items():
        if keyword in schema:
            out_of_range = (
                f"{template.format(value)} {operator} {literal(schema[keyword])}"
            )
            yield keyword, f"{_is_type(value, json_type)} AND {out_of_range}"


def _fields(schema: Mapping, value: str, path: str, depth: int) -> str:
    fields = f"_fields{depth}"
    entry = f"_entry{depth}"

    def build_field_violations(field_schema: Mapping | bool) -> str:
        field_path = f"concat({path}, '.', {entry}.key)"
        return _build_violations(field_schema, f"{entry}.value", field_path, depth + 1)

    when_clauses = "".join(
        f"WHEN {entry}.key = {literal(name)} THEN {build_field_violations(field_schema)} "
        for name, field_schema in schema.get("properties", {}).items()
    )
    default_expr = build_field_violations(schema.get("additionalProperties", True))
    entry_expr = (
        f"CASE {when_clauses}ELSE {default_expr} END" if when_clauses else default_expr
    )
    required = f"CAST(array({literals(schema.get('required', ()))}) AS array<string>)"
    missing = f"array_except({required}, map_keys({fields}))"
    required_violations = (
        f"transform({missing}, _name -> concat('required:', {path}, '.', _name))"
    )
    field_violations = (
        f"flatten(transform(map_entries({fields}), {entry} -> {entry_expr}))"
    )
    as_map = f"try_cast({value} AS map<string, variant>)"
    return let(f"concat({required_violations}, {field_violations})", **{fields: as_map})


def _item_violations(schema: Mapping, value: str, path: str, depth: int) -> str:
    item, index = f"_item{depth}", f"_index{depth}"
    expr = _build_violations(
        schema["items"], item, f"concat({path}, '[', {index}, ']')", depth + 1
    )
    return f"flatten(transform(try_cast({value} AS array<variant>), ({item}, {index}) -> {expr}))"
