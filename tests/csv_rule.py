"""The CSV sample's reading rule stated in plain Python, for tests."""


def py_csv(line):
    """The sample's CSV rule: fields split on commas; a field opening with a quote runs to its closing quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "unclosed_quote", None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            end = line.find(",", j)
            i = n if end < 0 else end
            fields.append("".join(buf) + line[j + 1 : i])
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) > 13:
        return "too_many_fields", None
    return None, fields
