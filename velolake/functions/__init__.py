"""Column expressions shared by the jobs.

Each function takes column names (or SQL text) and returns one built-in expression, so execution
stays in the JVM and a plan with hundreds of parsing rules is still quick to build.
"""
