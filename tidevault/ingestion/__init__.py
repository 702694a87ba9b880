"""Parse raw messages and extract lines into typed rows, reporting bad records and schema drift."""
