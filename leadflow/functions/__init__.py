"""Column functions: pure expressions, evaluated JVM-side inside codegen."""
