"""Column expressions that run entirely in the JVM, without starting Python workers."""
