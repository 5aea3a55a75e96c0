"""Digests of definitions that stay the same from one process to the next.

A Python function counts by its syntax tree, so layout, comments and its docstring do not matter.
With it count its defaults, the values that it captures, and whatever it names in its own package:
constants, windows, helpers and UDFs, classes, and their instances with all attributes. Code from
other packages counts by its name only. The order of a mapping counts too, as code can depend on it.
"""

from __future__ import annotations

import ast
import dataclasses
import hashlib
import inspect
import linecache
import re
import sys
from argparse import Namespace
from collections.abc import Iterator, Mapping, Set
from contextlib import contextmanager
from datetime import date, time, timedelta, timezone
from enum import Enum
from functools import cached_property, lru_cache, partial
from numbers import Number
from pathlib import PurePath
from types import CodeType, FunctionType, ModuleType, SimpleNamespace
from typing import Any
from uuid import UUID
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tablewright.plans.column_digests import column_digest_parts

OPERATIONAL_METADATA = {"operational": True}
"""The metadata of a dataclass field that decides how rows are computed, but not which."""

_TIME_TYPES = (date, time, timedelta, timezone, ZoneInfo)
_SCALAR_TYPES = (str, bytes, Number, np.generic, Enum, UUID, type(None))
_VALUE_TYPES = (*_SCALAR_TYPES, *_TIME_TYPES, range, PurePath, DataType)
_LIBRARY_PACKAGE = __name__.partition(".")[0]
_PLATFORM_PACKAGES = {_LIBRARY_PACKAGE, "pyspark", "py4j", *sys.stdlib_module_names}
"""The packages whose objects hold the state of a process, and are no part of any definition."""
_FUNCTION_NODE_TYPES = (ast.FunctionDef, ast.Lambda)


def digest(*values: Any) -> str:
    """Twelve hex digits. An object without a value, such as a DataFrame, counts by its type."""
    return hashlib.sha256(
        repr(_DigestSerializer().describe(values)).encode()
    ).hexdigest()[:12]


def is_digestible(value: Any) -> bool:
    """Whether a digest tells this object from others of its type."""
    describer = _DigestSerializer()
    describer.describe(value)
    return not describer.met_opaque


def sort_by_name(named: Mapping[str, Any]) -> dict[str, Any]:
    """A mapping whose order decides nothing, in an order that does not change its digest."""
    return {name: named[name] for name in sorted(named)}


class _DigestSerializer:
    def __init__(self) -> None:
        self.met_opaque = False
        self._modules: list[str] = []
        self._visited: dict[FunctionType | type, int] = {}
        self._enclosing: list[int] = []

    def describe(self, value: Any) -> Any:
        if id(value) in self._enclosing:
            return "cycle", self._enclosing[::-1].index(id(value))
        with _push_scope(self._enclosing, id(value)):
            return self._contents(value)

    def _contents(self, value: Any) -> Any:
        describe = self.describe
        match value:
            case _ if isinstance(value, _VALUE_TYPES):
                return repr(value)
            case Column():
                return describe(column_digest_parts(value))
            case WindowSpec():
                return describe(lit(0).over(value))
            case re.Pattern():
                return value.pattern, value.flags
            case np.ndarray():
                return describe(value.tolist())
            case pd.DataFrame() | pd.Series():
                return value.to_csv()
            case Mapping():
                return list(map(describe, value.items()))
            case Set():
                return sorted(map(describe, value), key=repr)
            case list() | tuple():
                return list(map(describe, value))
            case partial():
                return describe([value.func, value.args, value.keywords])
            case SimpleNamespace() | Namespace():
                return describe(sort_by_name(vars(value)))
            case staticmethod() | classmethod():
                return describe(value.__func__)
            case property():
                return describe(value.fget)
            case cached_property():
                return describe(value.func)
            case ModuleType():
                return value.__name__
            case _ if "evalType" in getattr(value, "__dict__", ()):
                return describe(["udf", value.func, value.returnType, value.evalType])
            case FunctionType() | type():
                return self._code(value)
            case _ if inspect.ismethod(value):
                with self._beginning_at(type(value.__self__)):
                    return describe([value.__func__, value.__self__])
            case _ if dataclasses.is_dataclass(value):
                fields = (
                    f.name
                    for f in dataclasses.fields(value)
                    if f.metadata != OPERATIONAL_METADATA
                )
                return describe(
                    [type(value), {name: getattr(value, name) for name in fields}]
                )
            case _ if inspect.isbuiltin(value) or isinstance(value, np.ufunc):
                return value.__name__
            case _ if "__wrapped__" in getattr(value, "__dict__", ()):
                return describe(value.__wrapped__)
            case _ if callable(value):
                with self._beginning_at(type(value)):
                    return self._instance(value)
        return self._instance(value)

    def _instance(self, value: Any) -> Any:
        if self._is_own(type(value).__module__):
            return self.describe([type(value), _instance_attributes(value)])
        self.met_opaque = True
        return type(value).__qualname__

    @contextmanager
    def _beginning_at(self, owner: type) -> Iterator[None]:
        """Let an object's class say which package is the definition's own, if no function has."""
        if self._modules or _top_level_package(owner.__module__) in _PLATFORM_PACKAGES:
            yield
        else:
            with _push_scope(self._modules, owner.__module__):
                yield

    def _code(self, defined: FunctionType | type) -> Any:
        module = defined.__module__ or ""
        is_library_class = (
            isinstance(defined, type) and _top_level_package(module) == _LIBRARY_PACKAGE
        )
        is_first = not self._modules and not is_library_class
        if defined in self._visited:
            return "again", self._visited[defined]
        if not (is_first or self._is_own(module)):
            return defined.__qualname__
        self._visited[defined] = len(self._visited)
        with _push_scope(self._modules, module):
            if isinstance(defined, type):
                return defined.__name__, self.describe(
                    [defined.__bases__, _class_members(defined)]
                )
            return self._function(defined)

    def _function(self, function: FunctionType) -> Any:
        code = function.__code__
        names = sorted(
            {name for nested in _nested_code(code) for name in nested.co_names}
        )
        used = {
            name: function.__globals__[name]
            for name in names
            if name in function.__globals__
        }
        used |= inspect.getclosurevars(function).nonlocals
        for alias, module in list(used.items()):
            if isinstance(module, ModuleType) and self._is_own(module.__name__):
                used[alias] = {
                    name: vars(module)[name] for name in names if name in vars(module)
                }
        return _describe_code(code), self.describe(
            [function.__defaults__, function.__kwdefaults__, used]
        )

    def _is_own(self, module: str) -> bool:
        """Whether code belongs with the definition, instead of with a library that it calls."""
        if not self._modules:
            return False
        home = self._modules[0]
        return (
            module == home
            or _top_level_package(module)
            == _top_level_package(home)
            != _LIBRARY_PACKAGE
        )


@contextmanager
def _push_scope(stack: list, item: Any) -> Iterator[None]:
    stack.append(item)
    try:
        yield
    finally:
        stack.pop()


def _class_members(defined: type) -> dict[str, Any]:
    """The methods, properties and constants of a class, without Python's own bookkeeping."""

    def counts(name: str, member: Any) -> bool:
        if isinstance(member, FunctionType | property):
            return True
        is_reserved = name[0] == name[-1] == "_" or name == "_abc_impl"
        return not (is_reserved or inspect.isdatadescriptor(member))

    members = {
        name: member for name, member in vars(defined).items() if counts(name, member)
    }
    return sort_by_name(members | dict(getattr(defined, "__members__", {})))


def _instance_attributes(instance: Any) -> dict[str, Any]:
    """What an object holds, without the cached properties that it fills in as it is used."""
    state = object.__getstate__(instance)
    plain, slots = state if isinstance(state, tuple) else (state, {})
    return {
        name: value
        for name, value in sort_by_name((plain or {}) | slots).items()
        if not isinstance(getattr(type(instance), name, None), cached_property)
    }


def _top_level_package(module: str) -> str:
    return module.partition(".")[0]


def _nested_code(code: CodeType) -> Iterator[CodeType]:
    yield code
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _nested_code(constant)


def _describe_code(code: CodeType) -> Any:
    """A function's parameters and statements, or its byte code if it has no source file."""
    node = _find_function_node(code)
    if node is None:
        return [
            (
                own.co_code,
                own.co_names,
                digest([c for c in own.co_consts if not inspect.iscode(c)]),
            )
            for own in _nested_code(code)
        ]
    if isinstance(node, ast.Lambda):
        return ast.unparse(node)
    statements = node.body[ast.get_docstring(node) is not None :]
    parameters = code.co_varnames[: code.co_argcount + code.co_kwonlyargcount]
    return parameters, list(map(ast.unparse, statements))


def _find_function_node(code: CodeType) -> ast.FunctionDef | ast.Lambda | None:
    """The one function of its name that begins on the code's first line."""
    source = "".join(linecache.getlines(code.co_filename))
    found = _definitions(source).get((code.co_firstlineno, code.co_name), [])
    return found[0] if len(found) == 1 else None


@lru_cache(maxsize=64)
def _definitions(source: str) -> dict[tuple[int, str], list]:
    found: dict[tuple[int, str], list] = {}
    for node in ast.walk(ast.parse(source)):
        if isinstance(node, _FUNCTION_NODE_TYPES):
            first = min(
                part.lineno for part in [node, *getattr(node, "decorator_list", [])]
            )
            found.setdefault((first, getattr(node, "name", "<lambda>")), []).append(
                node
            )
    return found
