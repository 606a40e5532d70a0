"""YAML config loading and component registries. Invalid configs are rejected before any data is read."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

import yaml

PACKAGED_CONFIG_DIR = Path(__file__).parent / "configs"


class ConfigError(ValueError):
    """Raised when a config references an unknown name or passes invalid arguments."""


def load_config(source: str | Path | Mapping) -> dict:
    """Load a config from a mapping, a YAML file path or the name of a packaged config."""
    if isinstance(source, Mapping):
        return dict(source)
    for path in (Path(source), PACKAGED_CONFIG_DIR / f"{source}.yaml"):
        if path.is_file():
            return yaml.safe_load(path.read_text(encoding="utf-8"))
    packaged_names = sorted(path.stem for path in PACKAGED_CONFIG_DIR.glob("*.yaml"))
    raise ConfigError(
        f"{source} is neither a file nor one of the packaged configs {packaged_names}"
    )


def _matches_annotation(value: Any, annotation: Any) -> bool:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation in (inspect.Parameter.empty, Any):
        return True
    if origin is UnionType:
        return any(_matches_annotation(value, member) for member in type_args)
    if origin is Sequence:
        return isinstance(value, (list, tuple)) and all(
            _matches_annotation(item, type_args[0]) for item in value
        )
    if annotation in (int, float):
        return isinstance(value, (int, annotation)) and not isinstance(value, bool)
    return isinstance(value, origin or annotation)


def bind_arguments(func: Callable, arguments: Mapping | None, label: str) -> partial:
    """Bind arguments to a function's keyword-only parameters, validating their names and annotated types."""
    keyword_params = {
        name: p
        for name, p in inspect.signature(func).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    }
    if not isinstance(arguments, Mapping | None):
        raise ConfigError(f"the arguments of {label} must be a mapping")
    arguments = dict(arguments or {})
    if unknown := set(arguments) - set(keyword_params):
        raise ConfigError(
            f"{label} has no arguments {sorted(unknown)}; it takes {list(keyword_params)}"
        )
    if missing := [
        name
        for name, p in keyword_params.items()
        if p.default is p.empty and name not in arguments
    ]:
        raise ConfigError(f"{label} needs the arguments {missing}")
    for name, value in arguments.items():
        if not _matches_annotation(value, keyword_params[name].annotation):
            raise ConfigError(f"{label} can't use {value!r} as {name}")
    return partial(
        func,
        **{name: arguments.get(name, p.default) for name, p in keyword_params.items()},
    )


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigError(message)


class Registry:
    """Registry of functions that configs reference by name. A config's `args` bind to their keyword-only parameters."""

    def __init__(self, kind: str):
        self.kind = kind
        self.functions: dict[str, Callable] = {}

    def register(self, name: str) -> Callable[[Callable], Callable]:
        def decorator(func: Callable) -> Callable:
            require(
                name not in self.functions,
                f"the {self.kind} {name!r} is already registered",
            )
            self.functions[name] = func
            return func

        return decorator

    def choose(self, name: str, args: Mapping | None = None) -> partial:
        require(
            name in self.functions,
            f"unknown {self.kind} {name!r}; choose from {sorted(self.functions)}",
        )
        return bind_arguments(self.functions[name], args, f"the {self.kind} {name!r}")

    def choose_all(self, entries: Sequence[Mapping]) -> list[partial]:
        """Resolve each entry of the form {name: ..., args: ...} to a function with its arguments bound."""
        for entry in entries:
            require(
                {"name"} <= set(entry) <= {"name", "args"},
                f"a {self.kind} is given as name and args, not {entry}",
            )
        return [self.choose(**entry) for entry in entries]
