"""DataFrame operators of the fraud application; each works on batch input and,
where it is stateless, unchanged on streams."""
