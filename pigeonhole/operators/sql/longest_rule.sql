coalesce(arg_max(left(w, -length(suffix)) || replacement, length(suffix)), any_value(w))
