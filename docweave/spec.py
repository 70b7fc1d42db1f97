"""Field specs: how each record field is typed and analyzed.

A `DocSpec` names the key field, the declared fields and the columns stored
in each document's JSON body. Fields that are not declared are still stored
(in ``_source``) but get no typed column. Specs compose: an OBJECT field or a
LIST of objects carries its own sub-fields, at any depth.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum


class FieldType(str, Enum):
    KEYWORD = "keyword"
    TEXT = "text"
    DATE = "date"
    BOOLEAN = "boolean"
    INTEGER = "integer"
    FLOAT = "float"
    DOUBLE = "double"
    OBJECT = "object"
    LIST = "list"


class Analyzer(str, Enum):
    """Text analysis of a TEXT field, and the sub-fields it adds.

    DEFAULT and STANDARD: tokens and raw. RAW_LOWER: tokens, text (the whole
    value lower-cased) and raw. PINYIN: tokens, pinyin, raw, pinyin_raw and
    raw_lower. PINYIN_RAW: tokens, text (the romanized value as one token)
    and raw.
    """

    DEFAULT = "default"
    STANDARD = "standard"
    RAW_LOWER = "raw_lower"
    PINYIN = "pinyin"
    PINYIN_RAW = "pinyin_raw"


SCALAR_TYPES = (
    FieldType.KEYWORD,
    FieldType.DATE,
    FieldType.BOOLEAN,
    FieldType.INTEGER,
    FieldType.FLOAT,
    FieldType.DOUBLE,
)


class SpecError(ValueError):
    """A spec that cannot be applied."""


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: FieldType = FieldType.KEYWORD
    analyzer: Analyzer | None = None
    copy_to: str | None = None
    sort_default: bool = False
    descending: bool = False
    fields: tuple["FieldSpec", ...] = ()
    element: FieldType | None = None

    def __post_init__(self) -> None:
        if self.analyzer is not None and self.type != FieldType.TEXT:
            raise SpecError(f"{self.name}: an analyzer applies only to TEXT fields")
        if self.copy_to is not None and (
            self.type != FieldType.TEXT or self.text_analyzer != Analyzer.DEFAULT
        ):
            raise SpecError(f"{self.name}: copy_to applies only to TEXT fields with the DEFAULT analyzer")
        if self.type == FieldType.OBJECT and not self.fields:
            raise SpecError(f"{self.name}: an OBJECT field needs sub-fields")
        if self.type == FieldType.LIST:
            if bool(self.fields) == (self.element is not None):
                raise SpecError(f"{self.name}: a LIST field needs either sub-fields or a scalar element type")
            if self.element is not None and self.element not in SCALAR_TYPES:
                raise SpecError(f"{self.name}: list elements must be scalar or objects")

    @property
    def text_analyzer(self) -> Analyzer:
        return self.analyzer or Analyzer.DEFAULT


@dataclass(frozen=True)
class DocSpec:
    """A collection: its name, key field, declared fields and stored columns."""

    name: str
    key: str
    fields: tuple[FieldSpec, ...]
    stored: tuple[str, ...] = field(default=())

    def __post_init__(self) -> None:
        if not self.key:
            raise SpecError("a collection needs a key field")
        sorts = [f.name for f in self.fields if f.sort_default]
        if len(sorts) > 1:
            raise SpecError(f"only one default sort field is allowed, got {sorts}")
        names = {f.name for f in self.fields}
        for f in self.fields:
            if f.copy_to is not None and f.copy_to in names:
                raise SpecError(f"copy_to target {f.copy_to} clashes with a declared field")

    @property
    def sort_field(self) -> FieldSpec | None:
        return next((f for f in self.fields if f.sort_default), None)

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)
