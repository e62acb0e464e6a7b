"""Text corpus preprocessing for LLM training. Nothing else in warnpanel depends on this package.

Each operator takes a DataFrame and its input column names; `jobs` runs the operators on a
directory of tables. Unless documented otherwise, all operators follow these conventions:

- IDs are integers and need not be unique. Null IDs sort last.
- Columns that an operator does not read may have any name and contents. Columns added by an
  operator overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
- Each text is processed in full. Task memory scales with the longest text, not the table size.
"""
