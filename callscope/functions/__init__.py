"""Column functions: pure ``Column -> Column`` expressions evaluated in the JVM."""
