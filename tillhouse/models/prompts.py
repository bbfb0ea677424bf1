"""The shared prompt format: instructions followed by the input facts."""

from collections.abc import Iterable, Mapping

# Separates the instructions from the facts for models that take no system prompt.
FACTS_HEADING = "\n\nFacts:\n"


def build_facts_template(
    columns: Iterable[str], decimals: Mapping[str, int] | None = None
) -> str:
    """Build one ``name: {name}`` template line per column, with optional fixed decimal places."""
    specs = {name: f":.{precision}f" for name, precision in (decimals or {}).items()}
    return "\n".join(f"{name}: {{{name}{specs.get(name, '')}}}" for name in columns)
