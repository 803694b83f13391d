"""Row-level SQL expression builders.

Unless a module says otherwise, its functions take Spark SQL expression strings (usually column names) and return
one. The JVM parses such a string in a single call, whereas a ``Column`` tree costs several Py4J calls per node.
"""
