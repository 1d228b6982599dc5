"""SQL quoting helpers for contexts that do not support bind parameters."""


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
