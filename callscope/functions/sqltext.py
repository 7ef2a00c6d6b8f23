"""Helpers for building Spark SQL expression strings."""

# Ordered, named expressions, each of which may reference earlier ones. As DataFrame columns they use
# codegen. Inside a lambda, where columns cannot be added, evaluate them with `let` or `inline_steps`.
Steps = dict[str, str]


def let(*, result: str, **bindings: str) -> str:
    """Evaluate `result` with each binding computed once and in scope for later bindings.

    Spark does not eliminate common subexpressions across CASE branches, and it copies a binary column on
    every read. Lambda variables avoid both costs. The cheapest way to bind one is to `aggregate` an empty
    array, which passes the initial value directly to the finish function.
    """
    for name, value in reversed(bindings.items()):
        result = (
            f"aggregate(array(), {value}, (_kept, _none) -> _kept, {name} -> {result})"
        )
    return result


def inline_steps(steps: Steps) -> str:
    """Combine the steps into a single expression that returns the last step's value."""
    *bindings, (_, result) = steps.items()
    return let(**dict(bindings), result=result)


def binary(value: bytes) -> str:
    """Format bytes as a SQL binary literal."""
    return f"X'{value.hex()}'"


def zero_bytes(size: int) -> str:
    """Return a binary literal of `size` zero bytes."""
    return binary(bytes(size))


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def evaluate_once(value: str) -> str:
    """Wrap `value` in a single-row generator, for an expensive column that a later filter references.

    Otherwise, predicate pushdown would inline the expression into the filter and evaluate it twice.
    """
    return f"explode(array({value}))"


def expand_struct_once(struct: str) -> str:
    """Evaluate a struct once, like `evaluate_once`, and expand it into one column per field."""
    return f"inline(array({struct}))"
