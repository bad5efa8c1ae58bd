"""Jobs composed from the operators: the batch refresh, the speed layer, and one
function per report or table, each taking a session and the folder of input
tables."""
