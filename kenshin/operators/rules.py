"""Rule-driven mapping: an ordered list of mapping rules becomes one projection.

Rules are plain dicts (as a team keeps them in JSON).  The list is walked
once on the driver, keeping for every output field the ``Column`` that
computes it; the row-by-row work is then a single ``select`` that Catalyst
optimises and code-generates like any other.  The last write to a field wins.

Rules read the input row; lookups, conditions and calculations may also read
top-level output fields written earlier.  A failing rule (a conversion that
does not parse) records an error ``(rule_index, rule_type, field, message)``,
leaves its target unchanged, and later rules still run; inside a
conditional branch a failure skips the rest of that branch, keeping earlier
writes.  Rule types:

``direct_mapping``, ``default_value``, ``map_missing_values``,
``data_type_conversion`` (``to_integer``, ``to_float``, ``to_date_yyyymmdd``,
``to_boolean``), ``round_number``, ``lookup_value`` (one target, or several
through ``output_mappings``), ``concat``, ``split``,
``create_nested_object``, ``calculate``, ``conditional_mapping``,
``entry_relationship_group`` and ``comment``.  Dotted targets write nested
fields; a null parent leaves the write without effect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kenshin.functions import convert
from kenshin.functions.text import blank

ERROR_TYPE = "struct<rule_index:int,rule_type:string,field:string,message:string>"

# Shapes a rule can create: field name to default value (None for null).
SHAPES: dict[str, dict[str, object]] = {
    "II": {"root": None, "extension": None},
    "CD": {"code": None, "code_system": None, "code_system_name": None, "display_name": None},
    "PQ": {"value": None, "unit": None},
    "MO": {"value": None, "currency": "JPY"},
    "Observation": {"item_code": None, "value": None, "value_type": "PQ", "unit": None},
    "Panel": {"type_code": "COMP", "components": None},
}


def bmi_function(weight_kg: Column, height_m: Column) -> Column:
    """Body mass index from weight (kg) and height (m), to two places."""
    return convert.bmi(weight_kg, height_m.try_cast("decimal(18,8)") * 100)


def bmi_cm_function(weight_kg: Column, height_cm: Column) -> Column:
    """Body mass index from weight (kg) and height (cm), to two places."""
    return convert.bmi(weight_kg, height_cm)


# Calculations a ``calculate`` rule can name: parameter names to a Column.
CALCULATIONS: dict[str, Callable[..., Column]] = {"bmi": bmi_function, "bmi_cm": bmi_cm_function}


@dataclass
class _Object:
    """A nested object being filled.

    Its leaves stay separate columns until the record is built, so a write to
    one of them neither repeats nor grows the expressions of the others.
    """

    leaves: dict[str, Column | _Object]
    present: Column | None = None  # rows that have the object; None for all

    def column(self) -> Column:
        whole = F.struct(*[_column(v).alias(k) for k, v in self.leaves.items()])
        return whole if self.present is None else F.when(self.present, whole)


def _column(value: Column | _Object) -> Column:
    return value.column() if isinstance(value, _Object) else value


def _replaced(prev: Column | _Object | None, value: Column | _Object, alive: Column | None) -> Column | _Object:
    """``value`` in the rows where ``alive`` holds (None: all), ``prev`` in the others."""
    if alive is None:
        return value
    if isinstance(value, _Object):
        if prev is None:
            return _Object(value.leaves, alive)
        if isinstance(prev, _Object) and prev.leaves.keys() == value.leaves.keys():
            leaves = {k: _replaced(prev.leaves[k], v, alive) for k, v in value.leaves.items()}
            return _Object(leaves, None if prev.present is None else prev.present | alive)
    return F.when(alive, _column(value)).otherwise(F.lit(None) if prev is None else _column(prev))


@dataclass
class _State:
    fields: dict[str, Column | _Object] = field(default_factory=dict)
    errors: list[Column] = field(default_factory=list)
    #: Errors that end what they occur in: a branch, or a whole panel.
    failures: list[Column] = field(default_factory=list)

    def get(self, name: str, default: Column | None = None) -> Column | None:
        """The output field as a column."""
        return _column(self.fields[name]) if name in self.fields else default


class RuleSet:
    """Compiles rules against the columns of an input DataFrame.

    ``lookups`` maps a table name to ``{code: value}``; a value may itself be
    a dict, for multi-output lookups.  Tables are small reference lists and
    become literal maps in the projection.
    """

    def __init__(self, rules: list[dict], input_columns: list[str], lookups: dict[str, dict] | None = None,
                 calculations: dict[str, Callable[..., Column]] | None = None):
        self.rules = rules
        self.inputs = set(input_columns)
        self.lookups = lookups or {}
        self.calculations = {**CALCULATIONS, **(calculations or {})}

    # -- reading -------------------------------------------------------------
    def _input(self, name: str | None) -> Column | None:
        return F.col(f"`{name}`") if name in self.inputs else None

    def _source(self, st: _State, name: str, source: str = "input") -> Column:
        if source == "output":
            return st.get(name, F.lit(None).cast("string"))
        c = self._input(name)
        return c if c is not None else F.lit(None).cast("string")

    # -- writing -------------------------------------------------------------
    @staticmethod
    def _write(st: _State, target: str, value: Column | _Object, alive: Column | None) -> None:
        first, *path = target.split(".")
        held = st.fields.get(first)
        if path and isinstance(held, Column):  # a struct that came whole from the input
            inner = ".".join(path)
            st.fields[first] = held.withField(inner, _column(_replaced(held[inner], value, alive)))
            return
        fields, name = st.fields, first
        for part in path:
            parent = fields.get(name)
            if not isinstance(parent, _Object):
                return
            fields, name = parent.leaves, part
        fields[name] = _replaced(fields.get(name), value, alive)

    def _error(self, st: _State, failed: Column, index: int, rule: dict, target: str | None, message: str,
               alive: Column | None) -> Column:
        cond = failed if alive is None else (alive & failed)
        error = F.when(cond, F.struct(
            F.lit(index).alias("rule_index"), F.lit(rule.get("rule_type")).alias("rule_type"),
            F.lit(target).alias("field"), F.lit(message).alias("message")))
        st.errors.append(error)
        return error

    # -- conditions ----------------------------------------------------------
    def condition(self, st: _State, cond: dict) -> Column:
        """One of the six field tests; never null."""
        c = self._source(st, cond.get("input_field"), cond.get("source", "input"))
        op = cond.get("operator", "equals")
        text = F.coalesce(c.cast("string"), F.lit("None"))
        value = cond.get("value")
        value = "None" if value is None else ("True" if value is True else "False" if value is False else str(value))
        tests = {
            "equals": text == F.lit(value),
            "not_equals": text != F.lit(value),
            "exists": c.isNotNull(),
            "not_exists": c.isNull(),
            "is_empty": blank(c.cast("string")),
            "is_not_empty": ~blank(c.cast("string")),
        }
        return tests.get(op, F.lit(False))

    # -- compile -------------------------------------------------------------
    def compile(self) -> _State:
        st = _State()
        self._apply(st, self.rules, None, 1)
        return st

    def _apply(self, st: _State, rules: list[dict], alive: Column | None, base: int) -> Column | None:
        for offset, rule in enumerate(rules):
            alive = self._apply_one(st, rule, alive, base + offset)
        return alive

    def _apply_one(self, st: _State, rule: dict, alive: Column | None, index: int) -> Column | None:
        kind = rule.get("rule_type")
        out = rule.get("output_field")
        src = self._input(rule.get("input_field"))
        if kind == "direct_mapping":
            if src is not None and out:
                self._write(st, out, src, alive)
        elif kind == "default_value":
            if out:
                v = F.lit(rule.get("value"))
                if rule.get("input_field"):
                    prev = st.get(out, F.lit(None))
                    c = src if src is not None else F.lit(None).cast("string")
                    v = F.when(blank(c), v).otherwise(prev)
                self._write(st, out, v, alive)
        elif kind == "map_missing_values":
            if src is not None and out:
                mapped = rule.get("mapped_value")
                self._write(st, out, convert.map_missing(src, [str(x) for x in rule.get("missing_values", [])],
                                                         F.lit(mapped).cast("string")), alive)
        elif kind in ("data_type_conversion", "round_number"):
            if src is not None and out:
                if kind == "round_number":
                    value, err = convert.round_number(src, int(rule.get("digits", 0)))
                else:
                    fn = {"to_integer": convert.parse_integer, "to_float": convert.parse_number,
                          "to_date_yyyymmdd": convert.parse_date, "to_boolean": convert.parse_boolean}
                    conv = fn.get(rule.get("conversion_type"))
                    if conv is None:
                        return alive
                    value, err = conv(src)
                    if rule.get("conversion_type") == "to_float":
                        value = value.cast("double")
                message = f"{rule.get('conversion_type', 'round')} failed"
                st.failures.append(self._error(st, err, index, rule, out, message, alive))
                good = ~err if alive is None else (alive & ~err)
                self._write(st, out, value, good)
                return good if rule.get("_in_branch") else alive
        elif kind == "lookup_value":
            self._lookup(st, rule, alive)
        elif kind == "concat":
            if out:
                cols = [self._input(c) for c in rule.get("input_fields", [])]
                self._write(st, out, convert.concat_fields(cols, rule.get("delimiter", "")), alive)
        elif kind == "split":
            outs = rule.get("output_fields", [])
            if src is not None and outs:
                for target, part in zip(outs, convert.split_field(src, rule["delimiter"], len(outs))):
                    self._write(st, target, part, alive)
        elif kind == "create_nested_object":
            shape = SHAPES.get(rule.get("class_name"))
            if shape is not None and out:
                self._write(st, out, _Object({k: F.lit(v) for k, v in shape.items()}), alive)
        elif kind == "calculate":
            self._calculate(st, rule, alive, index)
        elif kind == "conditional_mapping":
            cond = self.condition(st, rule.get("condition", {}))
            for branch, test in ((rule.get("then_rules", []), cond), (rule.get("else_rules", []), ~cond)):
                gate = test if alive is None else (alive & test)
                for r in branch:
                    gate = self._apply_one(st, dict(r, _in_branch=True), gate, index)
        elif kind == "entry_relationship_group":
            self._panel(st, rule, alive, index)
        return alive

    def _lookup(self, st: _State, rule: dict, alive: Column | None) -> None:
        name = rule.get("lookup_table_name")
        out = rule.get("output_field")
        table = self.lookups.get(name)
        # A field that an earlier rule wrote comes before the input column of the same name.
        # Without an input field, the target itself holds the key.
        field = rule.get("input_field") or out
        key = F.coalesce(st.get(field, F.lit(None)).cast("string"),
                         self._source(st, rule.get("input_field")).cast("string"))
        default = rule.get("default_on_miss")
        mappings = rule.get("output_mappings")
        if table is None:
            if out and not mappings:
                self._write(st, out, F.lit(default).cast("string"), alive)
            return
        if mappings:
            for m in mappings:
                attr = m["source_key_from_lookup"]
                pairs = [x for code, rec in table.items() for x in (F.lit(code), F.lit(
                    rec.get(attr) if isinstance(rec, dict) else None).cast("string"))]
                lit_map = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
                hit = F.map_contains_key(lit_map, key) if pairs else F.lit(False)
                prev = st.fields.get(m["target_property"].split(".")[0])
                value = F.when(hit, F.try_element_at(lit_map, key))
                if isinstance(default, dict):
                    value = F.when(hit, value).otherwise(F.lit(default.get(attr)).cast("string"))
                elif "." not in m["target_property"]:
                    value = F.when(hit, value).otherwise(st.get(m["target_property"], F.lit(None)).cast("string"))
                elif prev is None:
                    continue
                self._write(st, m["target_property"], value, alive)
            return
        pairs = [x for code, v in table.items()
                 for x in (F.lit(code), F.lit(v.get("value") if isinstance(v, dict) else v).cast("string"))]
        lit_map = F.create_map(*pairs)
        hit = F.coalesce(F.map_contains_key(lit_map, key), F.lit(False))
        value = F.when(hit, F.try_element_at(lit_map, key)).otherwise(F.lit(default).cast("string"))
        if out:
            self._write(st, out, value, alive)

    def _calculate(self, st: _State, rule: dict, alive: Column | None, index: int) -> None:
        fn = self.calculations.get(rule.get("calculation_name"))
        out = rule.get("output_field")
        if fn is None or not out:
            return
        args, failed = {}, F.lit(False)
        for m in rule.get("input_mapping", []):
            c = self._source(st, m["source_field"], m.get("source_type", "input"))
            if m.get("default_if_missing") is not None:
                c = F.coalesce(c.cast("string"), F.lit(str(m["default_if_missing"])))
            dtype = m.get("data_type")
            if dtype in ("float", "integer"):
                v, e = (convert.parse_number if dtype == "float" else convert.parse_integer)(c.cast("string"))
                failed = failed | (c.isNotNull() & v.isNull())
                c = v.cast("double") if dtype == "float" else v
            args[m["param_name"]] = c
        self._error(st, failed, index, rule, out, "calculation input failed", alive)
        self._write(st, out, fn(**args), ~failed if alive is None else (alive & ~failed))

    def _panel(self, st: _State, rule: dict, alive: Column | None, index: int) -> None:
        """Append a panel to its anchor; a row in which a component's conversion fails gets no panel.

        The failure ends the panel's rules.  A failed calculation leaves only its
        own field empty.  Every error met is recorded, also those of a discarded panel.
        """
        anchor = rule.get("output_field_anchor")
        parts = [r for comp in rule.get("components", []) for r in comp.get("rules") or []]
        if not anchor or any(r.get("rule_type") == "entry_relationship_group" for r in parts):
            message = "a panel cannot hold a panel" if anchor else "no anchor for the panel"
            st.failures.append(self._error(st, F.lit(True), index, rule, anchor, message, alive))
            return
        comps, failures, going = [], [], alive
        for comp in rule.get("components", []):
            sub_rules = comp.get("rules") or []
            if not sub_rules:
                continue
            sub = _State()
            for r in sub_rules:
                going = self._apply_one(sub, r | {"_in_branch": True}, going, index)
            failures += sub.failures
            st.errors += sub.errors
            if sub.fields:
                comps.append(sub)
        if failures:
            first = F.coalesce(*failures)
            st.failures.append(first if alive is None else F.when(alive, first))
            alive = first.isNull() if alive is None else (alive & first.isNull())
        if not comps:
            return
        names = sorted({k for c in comps for k in c.fields})
        structs = [F.struct(*[c.get(n, F.lit(None)).cast("string").alias(n) for n in names]) for c in comps]
        panel = F.struct(F.lit(rule.get("entry_relationship_typeCode", "COMP")).alias("type_code"),
                         F.array(*structs).alias("components"))
        prev = st.get(anchor)
        arr = F.array(panel) if prev is None else F.array_append(F.coalesce(prev, F.array()), panel)
        self._write(st, anchor, arr, alive)


def apply_rules(df: DataFrame, rules: list[dict], lookups: dict[str, dict] | None = None,
                keep: list[str] | None = None, record: str = "record") -> DataFrame:
    """Map ``df`` through ``rules``: ``keep`` columns, a ``record`` struct and ``errors``.

    One output row per input row.  The raw row is kept as ``raw``.
    """
    st = RuleSet(rules, df.columns, lookups).compile()
    fields = [_column(c).alias(n) for n, c in st.fields.items()]
    rec = F.struct(*fields) if fields else F.struct(F.lit(None).alias("_empty"))
    errors = F.array_compact(F.array(*st.errors)) if st.errors else F.array().cast(f"array<{ERROR_TYPE}>")
    raw = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(*(keep or []), rec.alias(record), errors.alias("errors"), raw.alias("raw"))


def flatten(record: Column, schema, prefix: str = "") -> list[tuple[str, Column]]:
    """``(key, text)`` pairs of every leaf of a struct, keys in camel case with the parents as prefix.

    A coded value (a struct with ``code`` and ``display_name``) with neither
    is left out whole.
    """
    from pyspark.sql.types import ArrayType, StructType

    out = []
    for f in schema.fields:
        key = prefix + (f.name if not prefix else f.name[:1].upper() + f.name[1:])
        key = "".join(p[:1].upper() + p[1:] if i else p for i, p in enumerate(key.split("_")))
        c = record[f.name]
        if isinstance(f.dataType, StructType):
            names = {x.name for x in f.dataType.fields}
            sub = flatten(c, f.dataType, key)
            if {"code", "display_name"} <= names:
                keepit = c["code"].isNotNull() | c["display_name"].isNotNull()
                sub = [(k, F.when(keepit, v)) for k, v in sub]
            out += sub
        elif isinstance(f.dataType, ArrayType):
            out.append((key, F.to_json(c)))
        else:
            out.append((key, c.cast("string")))
    return out


def flatten_column(df: DataFrame, record: str = "record") -> Column:
    """A ``map<string,string>`` of the record's leaves, nulls omitted."""
    pairs = flatten(F.col(record), df.schema[record].dataType)
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), v)])
    return F.map_filter(m, lambda k, v: v.isNotNull())
