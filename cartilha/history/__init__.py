"""Change tracking across repeated extractions of the student table."""
