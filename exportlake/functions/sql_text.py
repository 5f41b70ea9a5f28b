"""Helpers for expressions that are kept as SQL text so that a catalog view can store them."""


def quoted(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so `value` is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
