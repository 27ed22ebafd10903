"""Schema-generic ``DataFrame -> DataFrame`` operators; column names come in as arguments."""
